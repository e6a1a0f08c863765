WITH samples AS (
    SELECT DISTINCT sample_id, unit_id, t, reading
    FROM curve_samples
    WHERE isfinite(t) AND isfinite(reading)
), span AS (
    SELECT min(t) AS lo, max(t) AS hi, 1.06 * stddev_pop(t) * pow(count(*), -0.2) AS bandwidth
    FROM samples
), weighted AS (
    SELECT i::INTEGER AS grid_no, lo + i * (hi - lo) / 399 AS t0, bandwidth, reading,
           exp(-pow((t - t0) / nullif(bandwidth, 0), 2) / 2) AS w
    FROM span, samples, range(400) AS points(i)
)
SELECT grid_no, t0, bandwidth,
       sum(w * reading) FILTER (w > 1e-10) / sum(w) FILTER (w > 1e-10) AS mean_curve
FROM weighted
GROUP BY grid_no, t0, bandwidth
