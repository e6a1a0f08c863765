WITH usable AS (
    SELECT * FROM cars WHERE isfinite(horsepower) AND isfinite(mpg)
), shuffled AS (
    SELECT *, row_number() OVER (ORDER BY md5('split|26|' || car_id), car_id) - 1 AS pos,
           count(*) OVER () * 9 // 10 AS n_train
    FROM usable
)
SELECT car_id, horsepower, mpg, CASE WHEN pos < n_train THEN 'train' ELSE 'test' END AS split
FROM shuffled
