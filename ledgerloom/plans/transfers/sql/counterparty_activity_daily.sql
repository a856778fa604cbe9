-- uses: transfer_ends, address_registry
SELECT t.blockchain, t.address, block_time::DATE AS block_date, o.owner_name AS counterparty,
    token_address, nullif(count(*) FILTER (direction = 1), 0) AS transfers_in,
    sum(amount_usd) FILTER (direction = 1) AS usd_in,
    nullif(count(*) FILTER (direction = -1), 0) AS transfers_out,
    sum(amount_usd) FILTER (direction = -1) AS usd_out
FROM transfer_ends t JOIN address_registry USING (blockchain, address)
JOIN address_registry o ON o.blockchain = t.blockchain AND o.address = other_address
WHERE amount_usd IS NOT NULL GROUP BY ALL
