WITH patterns AS (
    SELECT '(-?[0-9]+(\.[0-9]+)?|\?|"(-?[0-9]+(\.[0-9]+)?|\?)?")?,' AS fraction,
           '(-?[0-9]{1,9}|\?|"(-?[0-9]{1,9}|\?)?")?,' AS whole
), lines AS (
    SELECT car_csv_lines.*,
           regexp_full_match(raw_line, fraction || whole || repeat(fraction, 4) || repeat(whole, 2)
                                       || '([^",]*|"([^"]|"")*")') AS is_record,
           regexp_replace(raw_line, '^([^,]*,){8}', '') AS name,
           [nullif(nullif(field, ''), '?') FOR field IN list_append(
               string_split(replace(raw_line, '"', ''), ',')[1:8],
               CASE WHEN name LIKE '"%' THEN replace(name[2:-2], '""', '"') ELSE name END
           )] AS fields
    FROM car_csv_lines, patterns
)
SELECT 'primary_up' AS attempt, 'primary' AS loaded_from, horsepower, mpg, model_name
FROM cars
WHERE isfinite(horsepower) AND isfinite(mpg)
UNION ALL
SELECT 'primary_down', 'fallback', fields[4]::DOUBLE, fields[1]::DOUBLE, fields[9]
FROM lines
WHERE is_record AND list_count(fields) = 9
