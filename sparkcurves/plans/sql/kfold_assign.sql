WITH usable AS (
    SELECT * FROM cars WHERE isfinite(horsepower) AND isfinite(mpg)
), shuffled AS (
    SELECT *, row_number() OVER (ORDER BY md5('split|26|' || car_id), car_id) - 1 AS pos,
           count(*) OVER () * 9 // 10 AS n_train
    FROM usable
)
SELECT car_id, (ntile(10) OVER (ORDER BY md5('fold|26|' || car_id), car_id) - 1)::INTEGER AS fold
FROM shuffled
WHERE pos < n_train
