WITH usable AS (
    SELECT * FROM cars WHERE isfinite(horsepower) AND isfinite(mpg)
)
SELECT horsepower, row_number() OVER (ORDER BY horsepower) - 1 AS point_no,
       min(car_id) AS car_id, arg_min(mpg, car_id) AS mpg, count(*) AS n_cars
FROM usable
GROUP BY horsepower
