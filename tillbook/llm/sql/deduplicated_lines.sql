-- For documents with unique ids.
WITH lines AS (
    SELECT doc_id, line, number, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
),
windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER own AS last_line,
        [bare, lead(bare) OVER own, lead(bare, 2) OVER own] AS contents
    FROM lines
    WHERE bare != ''
    WINDOW own AS (PARTITION BY doc_id ORDER BY number)
),
repeats AS (
    SELECT doc_id, first_line, last_line
    FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
),
covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS gone
    FROM repeats
),
rebuilt AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text,
        count(gone) AS n_lines_removed,
        count(gone) > 0 AND count(*) FILTER (gone IS NULL AND bare != '') = 0 AS emptied
    FROM lines
    LEFT JOIN covered USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_lines_removed, 0) AS n_lines_removed,
    coalesce(emptied, false) AS emptied
FROM documents
LEFT JOIN rebuilt USING (doc_id)
