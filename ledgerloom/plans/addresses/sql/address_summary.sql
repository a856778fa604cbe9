WITH senders AS (
    SELECT blockchain, from_address AS address, count(*) AS tx_count,
        trunc(epoch(max(block_time) - min(block_time)) / 86400)::INT AS age_days,
        trunc(epoch(TIMESTAMP '2024-03-03 12:00' - max(block_time)) / 86400)::INT AS recency_days,
        trunc(epoch(TIMESTAMP '2024-03-03 12:00' - min(block_time)) / 86400) AS d,
        sum(if(gas_price = 0, 0, gas_used::HUGEINT * gas_price + coalesce(l1_fee, 0)) / 1e18) AS gas
    FROM chain_transactions GROUP BY ALL
)
SELECT blockchain, address, tx_count, age_days, recency_days,
    coalesce(list_max([b FOR b IN bands IF age_days > b]), 0) AS age_band,
    coalesce(list_max([b FOR b IN bands IF recency_days > b]), 0) AS recency_band,
    CASE WHEN d = 0 THEN 'First Time User' WHEN tx_count = 1 THEN 'One Time User'
        WHEN tx_count / d >= 1 THEN 'Daily User' WHEN tx_count / d >= 1 / 7 THEN 'Weekly User'
        WHEN tx_count / d >= 1 / 30 THEN 'Monthly User'
        WHEN tx_count / d >= 1 / 365 THEN 'Yearly User' ELSE 'Sparse Trader' END AS usage_frequency,
    gas AS gas_spent
FROM senders, (SELECT [7, 30, 91, 365, 730, 1095, 1460, 1825] AS bands)
