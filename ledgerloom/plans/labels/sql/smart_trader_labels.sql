-- uses: trade_sides, dex_sandwiches, asset_quotes
WITH sides AS (
    SELECT * FROM trade_sides
    WHERE block_time > '2024-01-03 12:00' AND amount_usd IS NOT NULL
        AND token_bought_symbol <> '' AND token_sold_symbol <> ''
),
habits AS (
    SELECT blockchain, taker,
        isodow(block_time) * count(*) OVER t - sum(isodow(block_time)) OVER t AS deviation,
        floor(epoch(block_time - lag(block_time) OVER (t ORDER BY block_time)) / 60) AS gap
    FROM sides WHERE is_bought WINDOW t AS (PARTITION BY blockchain, taker)
),
retail AS (
    SELECT blockchain, taker FROM habits GROUP BY ALL
    HAVING sum(deviation * deviation * deviation) <> 0 AND avg(gap) > 60
    EXCEPT SELECT blockchain, contract_address FROM chain_traces
    EXCEPT SELECT blockchain, tx_from FROM dex_sandwiches
),
latest AS (
    SELECT blockchain, token_address, last(price ORDER BY price_minute, price) AS price
    FROM asset_quotes GROUP BY ALL
),
profits AS (
    SELECT blockchain, taker AS address, sum(amount * price - amount_usd) AS total_profit,
        total_profit / sum(amount_usd) AS profit_multiple
    FROM sides JOIN retail USING (blockchain, taker) JOIN latest USING (blockchain, token_address)
    WHERE amount IS NOT NULL
    GROUP BY blockchain, taker HAVING total_profit > 0 AND sum(amount_usd) > 0
)
SELECT *, percent_rank() OVER (PARTITION BY blockchain ORDER BY profit_multiple) AS profit_rank
FROM profits QUALIFY profit_rank >= 0.9
