WITH pairs AS (
    SELECT car_id, mpg,
           unnest(['cylinders', 'displacement', 'horsepower', 'weight', 'acceleration',
                   'model_year']) AS predictor,
           unnest([cylinders, displacement, horsepower, weight, acceleration, model_year]) AS x
    FROM cars
)
SELECT car_id, predictor, mpg, 1::DOUBLE AS p0, x AS p1, x * x AS p2
FROM pairs
WHERE isfinite(mpg) AND isfinite(x)
