WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [it FOR it IN string_split(body, chr(10)) IF regexp_matches(it, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
phrases AS (
    SELECT n, place, string_agg(word, ' ') OVER eight AS phrase
    FROM placed
    WINDOW eight AS (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
),
repeats AS (
    SELECT n, count(DISTINCT place + step) AS repeated
    FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY n, phrase) > 1), range(8) AS steps(step)
    GROUP BY n
),
-- The commonest function words of English, German, French and Spanish, a line each.
stop_words AS (
    SELECT unnest(regexp_extract_all('
        the of and to a in is that it for was on with as be by at this are from have not
        der die das und zu den von ist mit sich des auf für nicht dem ein eine im als
        le la les de du et à un une est que qui dans pour pas au sur ce il
        el los las del y en se por con no su para es al lo una', '\S+')) AS listed
),
stops AS (
    SELECT n, count(*) AS n_stop_words
    FROM placed
    WHERE word IN (SELECT unnest([listed, upper(listed[1]) || listed[2:]]) FROM stop_words)
    GROUP BY n
),
counts AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        coalesce(n_stop_words, 0) AS n_stop_words
    FROM texts LEFT JOIN repeats USING (n) LEFT JOIN stops USING (n)
),
judged AS (
    SELECT *, [it FOR it IN [
        if(n_words < 20, 'n_words', NULL),
        if(word_chars / greatest(n_words, 1) NOT BETWEEN 2.5 AND 12, 'mean_word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols_per_word', NULL),
        if(10 * n_capitals > 4 * word_chars, 'capital_share', NULL),
        if(100 * n_stop_words < 3 * greatest(n_words, 1), 'stop_word_share', NULL),
        if(2 * n_dup_lines > n_lines, 'duplicate_line_share', NULL),
        if(n_words < 3 * greatest(n_lines, 1), 'words_per_line', NULL),
        if(100 * n_repeat_words > 30 * n_words, 'repeated_word_share', NULL)
    ] IF it IS NOT NULL] AS broken_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    len(broken_rules) = 0 AS kept, broken_rules
FROM judged
