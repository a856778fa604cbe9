-- uses: native_payments, distinct_token_events
WITH moves AS (
    SELECT blockchain, tx_hash, trace_index, block_number, block_time, 'native' AS token_standard,
        from_address, coalesce(to_address, contract_address) AS to_address,
        value_raw AS amount_raw, 'trace-' || trace_index AS place
    FROM native_payments
    UNION ALL BY NAME
    SELECT blockchain, tx_hash, evt_index, block_number, block_time, token_standard,
        contract_address, amount AS amount_raw, 'event-' || evt_index AS place,
        if(event_name = 'Deposit', '0x' || repeat('0', 40), from_address) AS from_address,
        if(event_name = 'Withdrawal', '0x' || repeat('0', 40), to_address) AS to_address
    FROM distinct_token_events
    WHERE token_standard = 'erc20' AND event_name IN ('Transfer', 'Deposit', 'Withdrawal')
)
SELECT blockchain, tx_hash, evt_index, trace_index,
    concat_ws('/', blockchain, tx_hash, place) AS unique_key, m.block_number, m.block_time,
    tx_index, t.from_address AS tx_from, token_standard, contract_address, m.from_address,
    m.to_address, amount_raw
FROM moves m JOIN chain_transactions t USING (blockchain, tx_hash)
