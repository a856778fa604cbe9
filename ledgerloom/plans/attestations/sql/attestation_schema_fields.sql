-- uses: valid_events
WITH schemas AS (
    SELECT blockchain, p ->> 'uid' AS schema_uid,
        string_split(first(p ->> 'schema' ORDER BY block_number, evt_index, tx_hash), ',') AS pieces
    FROM valid_events WHERE event_name = 'SchemaRegistered' GROUP BY ALL
),
fields AS (
    SELECT blockchain, schema_uid, generate_subscripts(pieces, 1)::INT AS field_index,
        string_split(trim(unnest(pieces), ' '), ' ') AS words
    FROM schemas
)
SELECT * EXCLUDE (words), words[1] AS data_type, words[2] AS field_name
FROM fields WHERE len(words) = 2
