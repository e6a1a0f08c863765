WITH usable AS (
    SELECT * FROM cars WHERE isfinite(horsepower) AND isfinite(mpg)
), limits AS (
    SELECT min(mpg) - 0.2 * (max(mpg) - min(mpg)) AS lo,
           max(mpg) + 0.2 * (max(mpg) - min(mpg)) AS hi
    FROM usable
)
SELECT DISTINCT estimate_id,
       CASE WHEN isnan(claimed_mpg) THEN NULL
            WHEN claimed_mpg < lo THEN lo
            WHEN claimed_mpg > hi THEN hi
            ELSE claimed_mpg END AS clipped_mpg
FROM mpg_estimates, limits
