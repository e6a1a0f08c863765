WITH pages AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines,
        count(*) OVER (PARTITION BY source) AS host_pages
    FROM documents
),
placed AS (
    SELECT doc_id, source, host_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM pages
),
counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS n_pages
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM placed)
),
cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT dropped), '') AS text,
        count(*) FILTER (WHERE dropped) AS n_removed_lines
    FROM (SELECT *, content != '' AND n_pages >= 3 AND 100 * n_pages > host_pages AS dropped FROM counted)
    GROUP BY doc_id
)
SELECT doc_id, source, text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM pages LEFT JOIN cleaned USING (doc_id)
