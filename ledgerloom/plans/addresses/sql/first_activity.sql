-- uses: signature_registry
WITH firsts AS (
    SELECT *, '0x' || lower(hex(call_data))[1:8] AS selector FROM chain_transactions
    QUALIFY row_number() OVER (
        PARTITION BY blockchain, from_address ORDER BY block_number, tx_index, tx_hash) = 1
),
unambiguous AS (SELECT * FROM signature_registry QUALIFY count(*) OVER (PARTITION BY selector) = 1)
SELECT blockchain, from_address AS address, to_address AS first_to_address,
    block_time AS first_block_time, tx_hash AS first_tx_hash,
    if(selector = '0x' AND gas_used = 21000 AND value_raw > 0,
        'native_transfer', coalesce(function_name, selector)) AS first_function,
    value_raw / 1e18 AS first_amount
FROM firsts LEFT JOIN unambiguous USING (selector)
