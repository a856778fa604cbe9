SELECT blockchain, date_trunc('hour', block_time) AS block_hour, count(*) AS tx_count,
    count(*) FILTER (NOT success) AS failed_count, TRY_CAST(sum(gas_used) AS BIGINT) AS gas_used,
    max(gas_price) AS gas_price_max, avg(gas_price) AS gas_price_mean
FROM chain_transactions WHERE loaded_at <= block_time + INTERVAL 24 HOUR GROUP BY ALL
