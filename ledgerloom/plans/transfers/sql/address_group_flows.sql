-- uses: transfer_ends, address_registry
SELECT t.blockchain, block_time::DATE AS block_date, s.category AS from_category,
    r.category AS to_category, token_address, count(*) AS transfers,
    TRY_CAST(sum(coalesce(amount_raw, 0)::VARCHAR::BIGNUM)::VARCHAR AS DECIMAL(38, 0))
        AS amount_raw,
    sum(amount_usd) AS amount_usd
FROM transfer_ends t
JOIN address_registry s ON s.blockchain = t.blockchain AND s.address = from_address
JOIN address_registry r ON r.blockchain = t.blockchain AND r.address = to_address
WHERE direction = 1 GROUP BY ALL
