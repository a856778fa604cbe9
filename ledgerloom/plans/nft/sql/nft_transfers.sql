-- uses: distinct_token_events
WITH batches AS (
    SELECT blockchain, tx_hash, evt_index, unnest(token_ids) AS id, unnest(amounts_raw) AS text
    FROM distinct_token_events WHERE token_standard = 'erc1155' AND event_name = 'TransferBatch'
),
items AS (
    SELECT blockchain, tx_hash, evt_index, token_id,
        if(token_standard = 'erc721', 1, amount) AS amount, 'single' AS transfer_type
    FROM distinct_token_events
    WHERE (token_standard, event_name) IN (('erc721', 'Transfer'), ('erc1155', 'TransferSingle'))
    UNION
    SELECT blockchain, tx_hash, evt_index, id, TRY_CAST(text AS DECIMAL(38, 0)) AS amount, 'batch'
    FROM batches WHERE id IS NOT NULL AND regexp_full_match(text, '[0-9]{1,38}')
        AND amount BETWEEN 1 AND 2147483647
)
SELECT blockchain, tx_hash, evt_index, i.token_id, i.amount, e.block_number, e.block_time,
    contract_address, token_standard, transfer_type, e.from_address, e.to_address,
    t.from_address AS executed_by
FROM items i JOIN distinct_token_events e USING (blockchain, tx_hash, evt_index)
JOIN chain_transactions t USING (blockchain, tx_hash)
