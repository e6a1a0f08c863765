WITH usable AS (
    SELECT * FROM cars WHERE isfinite(horsepower) AND isfinite(mpg)
), span AS (
    SELECT min(horsepower) AS lo, max(horsepower) AS hi,
           1.06 * stddev_pop(horsepower) * pow(count(*), -0.2) AS h
    FROM usable
), counted AS (
    SELECT horsepower, count(*) AS n_cars FROM usable GROUP BY horsepower
)
SELECT i::INTEGER AS grid_no, horsepower, lo + i * (hi - lo) / 399 AS x0, n_cars,
       exp(-pow((horsepower - x0) / h, 2) / 2) AS kernel_weight
FROM span, counted, range(400) AS points(i)
WHERE h > 0 AND kernel_weight > 1e-10
