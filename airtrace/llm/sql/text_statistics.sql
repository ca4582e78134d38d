WITH texts AS (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
),
tokens AS (SELECT place, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts),
runs AS (
    SELECT place, start, list(word) OVER (
        PARTITION BY place ORDER BY start ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS run
    FROM tokens
),
repeated AS (FROM runs WHERE len(run) = 3 QUALIFY count(*) OVER (PARTITION BY place, run) > 1),
covered AS (
    SELECT place, count(DISTINCT start + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (place)
