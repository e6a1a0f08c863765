WITH usable AS (
    SELECT * FROM cars WHERE isfinite(horsepower) AND isfinite(mpg)
), claims AS (
    SELECT DISTINCT estimate_id, claimed_mpg, coalesce(isnan(claimed_mpg), true) AS was_imputed
    FROM mpg_estimates
)
SELECT estimate_id,
       CASE WHEN was_imputed THEN (SELECT avg(mpg) FROM usable) ELSE claimed_mpg END AS filled_mpg,
       was_imputed
FROM claims
