WITH usable AS (
    SELECT * FROM cars WHERE isfinite(horsepower) AND isfinite(mpg)
)
SELECT car_id, row_number() OVER (ORDER BY md5('split|26|' || car_id), car_id) - 1 AS pos
FROM usable
