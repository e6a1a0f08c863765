WITH samples AS (
    SELECT DISTINCT sample_id, unit_id, t, reading
    FROM curve_samples
    WHERE isfinite(t) AND isfinite(reading)
), weighted AS (
    SELECT *, exp(-pow((t - t0) / 1, 2) / 2) AS w
    FROM (SELECT *, unnest(range(61))::INTEGER AS t0 FROM samples)
)
SELECT cohort, t0, count(DISTINCT unit_id) FILTER (w > 1e-10) AS n_units,
       sum(w * reading) FILTER (w > 1e-10) / sum(w) FILTER (w > 1e-10) AS mean_curve
FROM weighted LEFT JOIN curve_units USING (unit_id)
GROUP BY cohort, t0
