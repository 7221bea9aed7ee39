WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, source, coalesce(text, '') AS body,
        dense_rank() OVER (ORDER BY doc_id, md5(coalesce(text, ''))) AS document,
        regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words,
        string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
),
words AS (
    SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS number FROM docs
),
windows AS (
    SELECT place, number,
        list(word) OVER (
            PARTITION BY place ORDER BY number ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
        ) AS contents
    FROM words
),
repeats AS (
    SELECT place, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT place, unnest(range(number, number + 8)) AS covered
        FROM (
            FROM windows WHERE len(contents) = 8
            QUALIFY count(*) OVER (PARTITION BY place, contents) > 1
        )
    )
    GROUP BY place
),
lines AS (
    SELECT *,
        lower(regexp_replace(
            trim(regexp_replace(line, '[ \t-\r]+', ' ', 'g'), ' '), '[0-9]+', '0', 'g'
        )) AS normal
    FROM (
        SELECT place, source, document, unnest(parts) AS line,
            count(DISTINCT document) OVER (PARTITION BY source) AS host_size
        FROM docs
    )
    WHERE normal != ''
),
judged AS (
    SELECT place, line,
        count(DISTINCT document) OVER (PARTITION BY source, normal)
            > greatest(4, least(0.002 * host_size, 1000)) AS frequent
    FROM lines
),
losses AS (
    SELECT place, count(*) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (frequent) AS n_lines_removed,
        sum(length(line)) FILTER (frequent) AS lost
    FROM judged
    GROUP BY place
),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_lines_removed, 0) AS n_lines_removed,
        100 * coalesce(lost, 0) > 50 * length(body) AS depleted
    FROM docs
    LEFT JOIN repeats USING (place)
    LEFT JOIN losses USING (place)
)
SELECT * EXCLUDE (n_lines_removed, depleted),
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND NOT depleted AS kept,
    n_lines_removed, depleted
FROM measured
