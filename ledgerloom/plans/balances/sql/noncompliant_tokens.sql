-- uses: rolling_balances_hourly
WITH day_ends AS (
    SELECT * FROM rolling_balances_hourly
    QUALIFY block_hour = max(block_hour) OVER (
        PARTITION BY blockchain, wallet_address, token_address, block_hour::DATE)
)
SELECT blockchain, token_address, count(DISTINCT wallet_address) AS wallets,
    min(block_hour)::DATE AS first_day, min(balance) AS lowest_balance
FROM day_ends WHERE balance < -1e-3 GROUP BY ALL
