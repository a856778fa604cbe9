-- uses: valid_events, asset_units, asset_prices
WITH legs AS (
    SELECT *, p ->> 'transferId' AS transfer_id, p ->> 'token' AS token_address FROM valid_events
)
SELECT a.blockchain, a.tx_hash, a.evt_index, a.block_time, a.transfer_id,
    a.p ->> 'user' AS recipient, d.blockchain AS source_chain, d.tx_hash AS source_tx_hash,
    trunc(epoch(a.block_time - d.block_time))::BIGINT AS delay_seconds,
    (a.p ->> 'amount')::DOUBLE / pow(10, decimals) AS amount, amount * usd AS amount_usd
FROM legs a LEFT JOIN asset_units USING (blockchain, token_address)
LEFT JOIN asset_prices ON chain = a.blockchain AND asset = a.token_address
    AND price_minute = date_trunc('minute', a.block_time)
LEFT JOIN legs d ON d.event_name = 'TransferSent' AND d.transfer_id = a.transfer_id
    AND d.blockchain <> a.blockchain
    AND d.block_time BETWEEN a.block_time - INTERVAL 30 DAY AND a.block_time + INTERVAL 1 DAY
WHERE a.event_name = 'TransferBonded'
QUALIFY row_number() OVER (PARTITION BY a.blockchain, a.tx_hash, a.evt_index
    ORDER BY d.block_time, d.blockchain, d.tx_hash, d.evt_index) = 1
