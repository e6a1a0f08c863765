WITH samples AS (
    SELECT DISTINCT sample_id, unit_id, t, reading
    FROM curve_samples
    WHERE isfinite(t) AND isfinite(reading)
), weighted AS (
    SELECT *, exp(-pow((t - t0) / 2, 2) / 2) AS w
    FROM (SELECT *, unnest(range(61))::INTEGER AS t0 FROM samples)
), curves AS (
    SELECT unit_id, t0, sum(w * reading) FILTER (w > 1e-10) / sum(w) FILTER (w > 1e-10) AS smooth
    FROM weighted
    GROUP BY unit_id, t0
), pooled AS (
    SELECT t0, sum(w * reading) FILTER (w > 1e-10) / sum(w) FILTER (w > 1e-10) AS mean
    FROM weighted
    GROUP BY t0
)
SELECT unit_id, count(smooth) AS n_points, sqrt(avg(pow(smooth - mean, 2))) AS rms_gap,
       max(abs(smooth - mean)) AS max_gap
FROM curves JOIN pooled USING (t0)
GROUP BY unit_id
