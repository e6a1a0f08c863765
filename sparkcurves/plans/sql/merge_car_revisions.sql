WITH latest AS (
    SELECT * FROM car_revisions
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY revised_at DESC, revision_id DESC) = 1
), merged AS (
    SELECT car_id, maker, horsepower, mpg, revision_id FROM latest WHERE NOT withdrawn
    UNION ALL
    SELECT car_id, maker, horsepower, mpg, NULL FROM cars ANTI JOIN latest USING (car_id)
)
SELECT car_id, maker, CASE WHEN isfinite(horsepower) THEN horsepower END AS horsepower,
       CASE WHEN isfinite(mpg) THEN mpg END AS mpg, revision_id
FROM merged
