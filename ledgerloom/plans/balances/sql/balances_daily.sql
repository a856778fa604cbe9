-- uses: balance_snapshots_daily, asset_prices
WITH reach AS (
    SELECT *, unnest(generate_series(block_date, DATE '2024-03-03', INTERVAL 1 DAY)) AS midnight
    FROM balance_snapshots_daily
),
in_force AS (
    SELECT * FROM reach
    QUALIFY block_date = max(block_date) OVER (
        PARTITION BY blockchain, wallet_address, token_standard, token_address, token_id, midnight)
)
SELECT blockchain, wallet_address, token_standard, token_address, token_id,
    midnight::DATE AS block_date, balance, balance * usd AS balance_usd,
    f.block_date AS last_updated
FROM in_force f LEFT JOIN asset_prices ON chain = blockchain AND price_minute = midnight
    AND asset = CASE token_standard
        WHEN 'native' THEN '0x' || repeat('0', 40) WHEN 'erc20' THEN token_address END
WHERE balance > 0
