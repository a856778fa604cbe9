-- Holds for documents and items whose ids are distinct and not null.
WITH texts AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words FROM documents
),
items AS MATERIALIZED (
    SELECT item_id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words,
        least(len(words), 13) AS width,
        CASE WHEN width = 13 THEN 2 WHEN width >= 10 THEN 1 ELSE 0 END AS tolerance
    FROM benchmark
    WHERE width >= 7
),
-- For each way to lay an item along a text, the places in the item at which the two agree.
alignments AS (
    SELECT doc_id, item_id, width, tolerance, in_text.size AS text_size, in_item.size AS item_size,
        in_text.place - in_item.place AS shift, list(in_item.place - 1) AS agreeing
    FROM (
        SELECT doc_id, len(words) AS size, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM texts
    ) AS in_text
    JOIN (
        SELECT item_id, width, tolerance, len(words) AS size, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM items
    ) AS in_item USING (word)
    GROUP BY ALL
    HAVING count(*) >= width - tolerance
),
found AS (
    SELECT doc_id, item_id, count(DISTINCT start + shift) AS windows,
        min(start + shift) AS first_word, max(start + shift + width) AS end_word
    FROM (SELECT *, unnest(range(item_size - width + 1)) AS start FROM alignments)
    WHERE start + shift BETWEEN 0 AND text_size - width
        AND len([it FOR it IN agreeing IF it >= start AND it < start + width]) >= width - tolerance
    GROUP BY doc_id, item_id
),
longest AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS items
    FROM found
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY windows DESC, item_id) = 1
)
SELECT doc_id, items IS NOT NULL AS contaminated, coalesce(items, 0) AS n_items, item_id, windows,
    first_word, end_word
FROM documents LEFT JOIN longest USING (doc_id)
