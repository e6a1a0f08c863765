WITH usable AS (
    SELECT * FROM cars WHERE isfinite(horsepower) AND isfinite(mpg)
), shuffled AS (
    SELECT *, row_number() OVER (ORDER BY md5('split|26|' || car_id), car_id) - 1 AS pos,
           count(*) OVER () * 9 // 10 AS n_train
    FROM usable
), span AS (
    SELECT min(horsepower) AS lo, max(horsepower) AS hi FROM shuffled WHERE pos < n_train
)
SELECT i::INTEGER AS grid_no, lo + i * (hi - lo) / 399 AS x0
FROM span, range(400) AS points(i)
