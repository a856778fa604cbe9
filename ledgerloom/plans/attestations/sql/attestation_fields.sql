-- uses: attestations, attestation_schema_fields
WITH cut AS (
    SELECT (blockchain, tx_hash, evt_index) AS id,
        regexp_extract_all(lower(raw_data[3:]), '.{64}') AS words
    FROM attestations WHERE regexp_full_match(raw_data, '0x([0-9a-fA-F]{2})*')
),
classed AS (
    SELECT id, place, word, TRY_CAST('0x0' || ltrim(word, '0') AS UBIGINT) AS number,
        try(decode(unhex(regexp_replace(word, '(00)+$', '')))) AS letters,
        CASE WHEN number <= 1 THEN 'bool' WHEN number < 1000000000000000000 THEN 'int'
            WHEN regexp_full_match(letters, '[ -~]+') THEN 'string'
            WHEN word LIKE repeat('0', 24) || '%' THEN 'address' ELSE 'bytes32' END AS kind
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut)
),
kept AS (
    SELECT *, place - row_number() OVER (PARTITION BY id, kind ORDER BY place) AS run FROM classed
    QUALIFY kind <> 'int' OR (number % 64 <> 0
        AND lead(kind, 1, '') OVER (PARTITION BY id ORDER BY place) <> 'string')
),
runs AS (
    SELECT id, kind, row_number() OVER (PARTITION BY id, kind ORDER BY run) AS turn,
        string_agg(CASE kind WHEN 'bool' THEN (number = 1)::VARCHAR WHEN 'int' THEN number::VARCHAR
            WHEN 'string' THEN letters WHEN 'address' THEN '0x' || word[25:] ELSE '0x' || word END,
            '' ORDER BY place) AS decoded_value
    FROM kept GROUP BY id, kind, run
),
slots AS (
    SELECT *, if(data_type LIKE '%int%', 'int', data_type) AS kind,
        row_number() OVER (PARTITION BY blockchain, schema_uid, kind ORDER BY field_index) AS turn
    FROM attestation_schema_fields
)
SELECT blockchain, tx_hash, evt_index, field_index, uid, data_type, field_name, decoded_value
FROM attestations JOIN slots s USING (blockchain, schema_uid)
LEFT JOIN runs r ON id = (blockchain, tx_hash, evt_index) AND r.kind = s.kind AND r.turn = s.turn
