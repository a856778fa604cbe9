-- uses: transfer_ends, address_registry
SELECT blockchain, address, token_address, owner_name,
    nullif(count(*) FILTER (direction = 1), 0) AS transfers_in,
    sum(amount_usd) FILTER (direction = 1) AS usd_in,
    nullif(count(*) FILTER (direction = -1), 0) AS transfers_out,
    sum(amount_usd) FILTER (direction = -1) AS usd_out,
    first(tx_hash ORDER BY block_time, tx_hash) AS first_tx_hash,
    last(tx_hash ORDER BY block_time, tx_hash) AS last_tx_hash
FROM transfer_ends JOIN address_registry USING (blockchain, address)
WHERE amount_usd IS NOT NULL GROUP BY ALL
