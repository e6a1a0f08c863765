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
), classed AS (
    SELECT file_name,
           CASE WHEN raw_line IS NULL OR regexp_full_match(raw_line, ' *') THEN 'blank'
                WHEN raw_line = 'mpg,cylinders,displacement,horsepower,weight,acceleration,'
                                || 'model_year,origin,model_name' THEN 'header'
                WHEN NOT is_record THEN 'malformed'
                WHEN list_count(fields) < 9 THEN 'incomplete'
                ELSE 'complete' END AS kind
    FROM lines
)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'header') AS n_header,
       count(*) FILTER (kind = 'malformed') AS n_malformed,
       count(*) FILTER (kind = 'incomplete') AS n_incomplete,
       count(*) FILTER (kind = 'complete') AS n_complete
FROM classed
GROUP BY file_name
