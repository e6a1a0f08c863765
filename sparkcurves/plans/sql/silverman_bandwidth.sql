WITH usable AS (
    SELECT * FROM cars WHERE isfinite(horsepower) AND isfinite(mpg)
)
SELECT maker, count(*) AS n_cars, stddev_pop(horsepower) AS sd_x,
       1.06 * stddev_pop(horsepower) * pow(count(*), -0.2) AS bandwidth
FROM usable
GROUP BY maker
