WITH lines AS (
    SELECT tx_id, block_time, signer, generate_subscripts(log_messages, 1) AS place,
        lower(hex(from_base64(regexp_extract(unnest(log_messages), '^Program (?:data|log): '
            || '((?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?)$', 1)))) AS h
    FROM program_transactions WHERE success
),
hops AS MATERIALIZED (
    SELECT *, regexp_extract_all(h, '..') AS bytes FROM lines
    WHERE length(h) >= 240 AND h LIKE lower(hex('swaphop1')) || '%'
)
SELECT tx_id, (row_number() OVER (PARTITION BY tx_id ORDER BY place))::INT AS hop_number,
    block_time, signer, h[17:80] AS pool_key, h[81:144] AS input_mint,
    ('0x' || array_to_string(list_reverse(bytes[73:80]), ''))::UBIGINT::DECIMAL(38, 0)
        AS input_amount,
    h[161:224] AS output_mint,
    ('0x' || array_to_string(list_reverse(bytes[113:120]), ''))::UBIGINT::DECIMAL(38, 0)
        AS output_amount
FROM hops
