-- uses: coin_prices
WITH blocks AS (
    SELECT DISTINCT ON (blockchain, block_number) * EXCLUDE (block_time, gas_used)
    FROM chain_blocks ORDER BY block_hash
)
SELECT blockchain, tx_hash, block_time, from_address, to_address,
    if(priority_fee_per_gas >= 0, coalesce(base_fee_per_gas, 0), gas_price) / 1e18 * gas_used
        AS base_fee,
    if(priority_fee_per_gas >= 0, priority_fee_per_gas / 1e18 * gas_used, NULL) AS priority_fee,
    coalesce(t.l1_fee, 0) / 1e18 AS l1_fee,
    coalesce(blob_base_fee / 1e18 * 131072 * len(blob_hashes), 0) AS blob_fee,
    gas_price / 1e18 * gas_used + coalesce(t.l1_fee, 0) / 1e18 + blob_fee AS tx_fee,
    tx_fee * usd AS tx_fee_usd, gas_used / nullif(gas_limit, 0) AS gas_limit_usage,
    miner AS block_proposer
FROM chain_transactions t JOIN blocks USING (blockchain, block_number)
LEFT JOIN coin_prices ON chain = blockchain AND price_minute = date_trunc('minute', block_time)
