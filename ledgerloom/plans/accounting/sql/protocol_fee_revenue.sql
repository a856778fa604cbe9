-- uses: valid_events, asset_units, asset_day_prices
WITH days AS (
    SELECT blockchain, contract_address AS pool_address, p ->> 'token' AS token_address,
        block_time::DATE AS block_date,
        TRY_CAST(sum((p ->> 'amount')::BIGNUM)::VARCHAR AS DECIMAL(38, 0)) AS amount_raw
    FROM valid_events WHERE event_name = 'ProtocolFee' GROUP BY ALL
)
SELECT days.*, amount_raw / pow(10, decimals) AS amount, amount * mean_usd AS fee_usd,
    CASE WHEN block_date < '2024-02-08' THEN 0.25 WHEN block_date < '2024-02-20' THEN 0.35
        ELSE 0.175 END::DOUBLE AS treasury_share,
    fee_usd * treasury_share AS treasury_revenue_usd
FROM days LEFT JOIN asset_units USING (blockchain, token_address)
LEFT JOIN asset_day_prices USING (blockchain, token_address, block_date)
