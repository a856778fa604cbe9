-- uses: trade_sides
WITH sides AS (
    SELECT blockchain, token_address, date_trunc('hour', block_time) AS block_hour, is_bought,
        sum(amount_usd) / sum(amount) AS side_price, count(*) AS n
    FROM trade_sides WHERE amount_usd IS NOT NULL AND amount > 0 GROUP BY ALL
)
SELECT blockchain, token_address, block_hour, max(side_price) FILTER (is_bought) AS bought_price,
    max(side_price) FILTER (NOT is_bought) AS sold_price, avg(side_price) AS price,
    sum(n)::BIGINT AS sides
FROM sides GROUP BY ALL
