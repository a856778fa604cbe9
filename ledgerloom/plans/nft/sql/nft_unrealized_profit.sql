-- uses: nft_wallet_actions, nft_floor_price_daily, nft_trades, coin_prices
WITH positions AS (
    FROM nft_wallet_actions
    QUALIFY row_number() OVER (PARTITION BY blockchain, wallet_address, nft_contract_address, token_id
        ORDER BY (block_number, evt_index, tx_hash, price, is_sell) DESC) = 1
),
asked AS (
    SELECT blockchain, contract_address AS nft_contract_address, avg(floor_price) AS ask
    FROM nft_floor_price_daily WHERE block_date >= DATE '2024-03-01' GROUP BY ALL
),
last_sales AS (
    SELECT *, if(currency_contract = '0x' || repeat('0', 40), price, price_usd / usd) AS native
    FROM nft_trades
    LEFT JOIN coin_prices ON chain = blockchain AND price_minute = date_trunc('minute', block_time)
    WHERE nft_amount = 1 AND price > 0 AND native IS NOT NULL
    QUALIFY block_time::DATE = max(block_time::DATE) OVER (
        PARTITION BY blockchain, nft_contract_address)
),
paid AS (
    SELECT blockchain, nft_contract_address, list_sort(list(native))[(count(*) + 19) // 20] AS low
    FROM last_sales GROUP BY ALL
)
SELECT blockchain, wallet_address, count(*) AS open_positions,
    count(DISTINCT nft_contract_address) AS collections, sum(price) AS open_cost,
    sum(coalesce(ask, low, 0)) AS floor_value,
    sum(coalesce(ask, low, 0) - price) AS unrealized_profit,
    unrealized_profit / nullif(open_cost, 0) AS unrealized_roi
FROM positions LEFT JOIN asked USING (blockchain, nft_contract_address)
LEFT JOIN paid USING (blockchain, nft_contract_address)
WHERE NOT is_sell GROUP BY 1, 2
