SELECT car_id, horsepower AS x, mpg AS y
FROM cars
WHERE isfinite(horsepower) AND isfinite(mpg)
