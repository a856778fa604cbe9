-- uses: dex_trades, dex_pools, valid_events
WITH changes AS (
    SELECT *, TRY_CAST(p ->> 'feePpm' AS INT) AS rate FROM valid_events
    WHERE event_name = 'FeeChanged' AND rate BETWEEN 0 AND 1000000
)
SELECT t.blockchain, t.tx_hash, t.evt_index, pool_address, coalesce(rate, d.fee_ppm) AS fee_ppm,
    c.block_time AS fee_changed_time, amount_usd * coalesce(rate, d.fee_ppm) / 1e6 AS fee_usd
FROM dex_trades t JOIN dex_pools d USING (blockchain, pool_address)
LEFT JOIN changes c ON c.blockchain = t.blockchain AND contract_address = pool_address
    AND (c.block_number, c.evt_index, c.tx_hash) < (t.block_number, t.evt_index, t.tx_hash)
QUALIFY row_number() OVER (PARTITION BY t.blockchain, t.tx_hash, t.evt_index
    ORDER BY c.block_number DESC, c.evt_index DESC, c.tx_hash DESC) = 1
