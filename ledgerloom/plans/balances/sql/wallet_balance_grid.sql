-- uses: rolling_balances_hourly, noncompliant_tokens, asset_prices
WITH reach AS (
    SELECT *,
        unnest(generate_series(block_hour::DATE, DATE '2024-03-03', INTERVAL 1 DAY)) AS midnight
    FROM rolling_balances_hourly ANTI JOIN noncompliant_tokens USING (blockchain, token_address)
)
SELECT blockchain, wallet_address, token_address, midnight::DATE AS block_date, balance_raw,
    balance, balance * usd AS balance_usd
FROM reach
LEFT JOIN asset_prices ON chain = blockchain AND asset = token_address AND price_minute = midnight
QUALIFY block_hour = max(block_hour) OVER (
    PARTITION BY blockchain, wallet_address, token_address, midnight)
