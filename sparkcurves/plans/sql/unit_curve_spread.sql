WITH samples AS (
    SELECT DISTINCT sample_id, unit_id, t, reading
    FROM curve_samples
    WHERE isfinite(t) AND isfinite(reading)
), weighted AS (
    SELECT *, exp(-pow((t - t0) / 2, 2) / 2) AS w
    FROM (SELECT *, unnest(range(61))::INTEGER AS t0 FROM samples)
), curves AS (
    SELECT t0, sum(w * reading) FILTER (w > 1e-10) / sum(w) FILTER (w > 1e-10) AS smooth
    FROM weighted
    GROUP BY unit_id, t0
)
SELECT t0::INTEGER AS t0, count(smooth) AS n_units, avg(smooth) AS mean_smooth,
       stddev_samp(smooth) AS sd_smooth, quantile_cont(smooth, 0.25) AS q1,
       quantile_cont(smooth, 0.5) AS median_smooth, quantile_cont(smooth, 0.75) AS q3
FROM range(61) AS minutes(t0) LEFT JOIN curves USING (t0)
GROUP BY t0
