-- uses: pool_liquidity_daily, distinct_token_events
WITH days AS (
    SELECT blockchain, pool_address, block_date, sum(liquidity_usd) AS liquidity_usd
    FROM pool_liquidity_daily GROUP BY ALL
)
SELECT d.blockchain, pool_address, block_date,
    sum(if(from_address = '0x' || repeat('0', 40), amount, 0)::VARCHAR::BIGNUM
        - if(to_address = '0x' || repeat('0', 40), amount, 0)::VARCHAR::BIGNUM
    )::DOUBLE / 1e18 AS supply,
    liquidity_usd, liquidity_usd / supply AS share_price
FROM days d JOIN distinct_token_events t ON t.blockchain = d.blockchain
    AND contract_address = pool_address AND block_time::DATE <= block_date
WHERE token_standard = 'erc20' AND event_name = 'Transfer' AND amount IS NOT NULL
GROUP BY d.blockchain, pool_address, block_date, liquidity_usd HAVING supply > 0
