WITH usable AS (
    SELECT * FROM cars WHERE isfinite(horsepower) AND isfinite(mpg)
), spanned AS (
    SELECT car_id, horsepower AS x, min(horsepower) OVER () AS lo, max(horsepower) OVER () AS hi
    FROM usable
)
SELECT car_id, 1::DOUBLE AS b0, x AS b1, pow(x, 2) AS b2, pow(x, 3) AS b3,
       pow(greatest(x - (lo + 1 * (hi - lo) / 5), 0), 3) AS b4,
       pow(greatest(x - (lo + 2 * (hi - lo) / 5), 0), 3) AS b5,
       pow(greatest(x - (lo + 3 * (hi - lo) / 5), 0), 3) AS b6,
       pow(greatest(x - (lo + 4 * (hi - lo) / 5), 0), 3) AS b7
FROM spanned
