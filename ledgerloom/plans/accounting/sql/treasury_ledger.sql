-- uses: transfer_ends, address_registry, token_metadata
SELECT t.blockchain, tx_hash, evt_index, trace_index, if(direction = 1, 'in', 'out') AS side,
    block_time, t.address AS treasury_address, token_address,
    CASE o.category WHEN 'treasury' THEN 11000 WHEN 'exchange' THEN 12000
        ELSE if(direction = 1, 31000, 32000) END AS account_code,
    direction * amount_usd AS value_usd,
    (sum(if(direction = 1, amount_raw, -amount_raw)::VARCHAR::BIGNUM) OVER so_far)::DOUBLE
        / pow(10, coalesce(decimals, 18)) AS holding,
    sum(value_usd) OVER so_far AS book_usd, holding * price_usd AS market_usd,
    market_usd - book_usd AS revaluation_usd
FROM transfer_ends t JOIN address_registry own USING (blockchain, address)
LEFT JOIN token_metadata USING (blockchain, contract_address)
LEFT JOIN address_registry o ON o.blockchain = t.blockchain AND o.address = other_address
WHERE own.category = 'treasury' AND amount_usd IS NOT NULL
WINDOW so_far AS (PARTITION BY t.blockchain, t.address, token_address ORDER BY block_time)
