SELECT 'model_columns' AS rule_name, car_id
FROM cars
WHERE NOT isnan(horsepower) AND NOT isnan(mpg)
UNION ALL
SELECT 'all_columns', car_id
FROM (SELECT * FROM cars WHERE COLUMNS(*) IS NOT NULL)
WHERE NOT isnan(COLUMNS('mpg|displacement|horsepower|weight|acceleration'))
