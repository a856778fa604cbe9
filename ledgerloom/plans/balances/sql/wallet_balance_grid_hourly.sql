-- uses: rolling_balances_hourly, noncompliant_tokens, asset_prices
WITH reach AS (
    SELECT *, unnest(generate_series(block_hour,
        TIMESTAMP '2024-03-03 12:00:00', INTERVAL 1 HOUR)) AS grid_hour
    FROM rolling_balances_hourly ANTI JOIN noncompliant_tokens USING (blockchain, token_address)
)
SELECT blockchain, wallet_address, token_address, grid_hour AS block_hour, balance_raw, balance,
    balance * usd AS balance_usd
FROM reach
LEFT JOIN asset_prices ON chain = blockchain AND asset = token_address AND price_minute = grid_hour
QUALIFY reach.block_hour = max(reach.block_hour) OVER (
    PARTITION BY blockchain, wallet_address, token_address, grid_hour)
