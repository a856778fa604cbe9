-- Holds for documents whose ids are distinct and not null.
WITH lines AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY doc_id, number) AS place,
        list_distinct(regexp_extract_all(
            translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        )) AS words
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
),
members AS MATERIALIZED (
    SELECT place, len(words) AS size, unnest(words) AS word FROM lines
),
repeated AS (
    SELECT later.place
    FROM members AS later
    JOIN members AS earlier ON earlier.word = later.word AND earlier.place < later.place
        AND 5 * earlier.size >= 4 * later.size AND 5 * later.size >= 4 * earlier.size
    GROUP BY later.place, later.size, earlier.place, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
),
rewritten AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text,
        list(number ORDER BY number) FILTER (goes) AS removed
    FROM (SELECT *, place IN (FROM repeated) AS goes FROM lines)
    GROUP BY doc_id
)
SELECT doc_id, rewritten.text, coalesce(removed, []) AS removed_lines,
    len(removed_lines) AS n_removed
FROM documents LEFT JOIN rewritten USING (doc_id)
