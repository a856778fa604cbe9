-- uses: valid_events, asset_units, asset_day_prices
WITH paydays AS (
    SELECT blockchain, p ->> 'admin' AS admin_address, p ->> 'token' AS token_address,
        block_time::DATE AS paid_date, sum((p ->> 'amount')::BIGNUM)::DOUBLE AS paid
    FROM valid_events WHERE event_name = 'OraclePaid' GROUP BY ALL
),
periods AS (
    SELECT *, paid_date - lag(paid_date) OVER (
        PARTITION BY blockchain, admin_address, token_address ORDER BY paid_date) AS days
    FROM paydays
),
covered AS (SELECT *, paid_date - unnest(generate_series(1, days))::INT AS block_date FROM periods)
SELECT blockchain, admin_address, token_address, block_date, paid_date,
    paid / pow(10, decimals) / days AS token_amount, token_amount * highest_usd AS usd_amount
FROM covered LEFT JOIN asset_units USING (blockchain, token_address)
LEFT JOIN asset_day_prices USING (blockchain, token_address, block_date)
