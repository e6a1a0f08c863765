WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS words
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place
    FROM windows
    WHERE words IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n
    FROM repeated, range(3) AS shifts (shift)
    GROUP BY doc_id
),
ledger AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
        len(regexp_extract_all(body, '[0-9]')) AS n_digits,
        len(regexp_extract_all(body, '!')) AS n_exclamations,
        (n_words < 50)::BIGINT
            + 2 * (2 * n_repeat_words > n_words)::INT
            + 4 * (10 * n_symbols > n_words)::INT
            + 8 * (2 * n_dup_lines > n_lines)::INT
            + 16 * (word_chars < 3 * n_words)::INT
            + 32 * (word_chars > 10 * n_words)::INT
            + 64 * (2 * n_capitals > word_chars)::INT
            + 128 * (2 * n_digits > word_chars)::INT
            + 256 * (4 * n_exclamations > n_words)::INT
            + 512 * (n_words < 4 * n_lines)::INT AS failed_rules
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failed_rules % 4 != 0 AS base_failed,
    failed_rules % 512 = 0 AS kept,
    n_lines, n_capitals, n_digits, n_exclamations, failed_rules,
    2 AS policy_version
FROM ledger
