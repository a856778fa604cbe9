-- uses: nft_trades, coin_prices
-- The exact daily figures of a collection, and the sorted samples behind its price quantile.
WITH sales AS (
    SELECT blockchain, nft_contract_address, block_time::DATE AS block_date, tx_hash,
        if(currency_contract = '0x' || repeat('0', 40), price, price_usd / usd) AS native
    FROM nft_trades
    LEFT JOIN coin_prices ON chain = blockchain AND price_minute = date_trunc('minute', block_time)
    WHERE nft_contract_address IS NOT NULL AND nft_amount = 1 AND price > 0
),
calendar AS (
    SELECT DISTINCT blockchain, nft_contract_address,
        unnest(generate_series(block_date, DATE '2024-03-03', INTERVAL 1 DAY))::DATE AS block_date
    FROM sales
)
SELECT calendar.*, count(tx_hash) AS trades, coalesce(sum(native), 0) AS volume_native,
    coalesce(min(native), 0) AS price_min, coalesce(max(native), 0) AS price_max,
    coalesce(list_sort(list(native) FILTER (native IS NOT NULL)), [0]) AS samples
FROM calendar LEFT JOIN sales USING (blockchain, nft_contract_address, block_date) GROUP BY ALL
