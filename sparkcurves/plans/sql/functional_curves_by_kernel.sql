WITH samples AS (
    SELECT DISTINCT sample_id, unit_id, t, reading
    FROM curve_samples
    WHERE isfinite(t) AND isfinite(reading)
), members AS (
    SELECT unit_id, t, reading, 2 AS h FROM samples
    UNION ALL
    SELECT NULL, t, reading, 1 FROM samples
), distances AS (
    SELECT *, (t - t0) / h AS u, unnest(['gaussian', 'epanechnikov', 'uniform']) AS kernel
    FROM (SELECT *, unnest(range(61))::INTEGER AS t0 FROM members)
), weighted AS (
    SELECT *, CASE
        WHEN kernel = 'gaussian' AND exp(-u * u / 2) > 1e-10 THEN exp(-u * u / 2)
        WHEN kernel = 'epanechnikov' AND abs(u) < 1 THEN (1 - u) * (1 + u)
        WHEN kernel = 'uniform' AND abs(u) <= 1 THEN 1
    END AS w
    FROM distances
)
SELECT kernel, unit_id, t0, count(w) AS n_support, sum(w * reading) / sum(w) AS smooth
FROM weighted
GROUP BY kernel, unit_id, t0
