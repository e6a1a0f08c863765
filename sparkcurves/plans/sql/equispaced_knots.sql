WITH usable AS (
    SELECT * FROM cars WHERE isfinite(horsepower) AND isfinite(mpg)
), spans AS (
    SELECT maker, min(horsepower) AS lo, max(horsepower) AS hi FROM usable GROUP BY maker
)
SELECT maker, k::INTEGER AS k, j::INTEGER AS knot_no, lo + j * (hi - lo) / (k + 1) AS knot
FROM spans, range(1, 11) AS counts(k), range(1, 11) AS numbers(j)
WHERE j <= k
