WITH sources AS (
    SELECT 'chain_transactions' AS table_name, blockchain, NULL AS event_name, block_time, loaded_at
    FROM chain_transactions
    UNION ALL SELECT 'token_events', blockchain, event_name, block_time, loaded_at FROM token_events
    UNION ALL SELECT 'swap_events', blockchain, NULL, block_time, loaded_at FROM swap_events
    UNION ALL
    SELECT 'decoded_events', blockchain, event_name, block_time, loaded_at FROM decoded_events
    UNION ALL
    SELECT 'balance_readings', blockchain, NULL, block_time, loaded_at FROM balance_readings
)
SELECT table_name, blockchain, event_name,
    max(block_time) FILTER (loaded_at <= '2024-03-03 23:00') AS newest_time,
    trunc(epoch(TIMESTAMP '2024-03-03 23:00' - newest_time))::BIGINT AS age_seconds,
    CASE WHEN age_seconds <= 43200 THEN 'pass' WHEN age_seconds <= 86400 THEN 'warn'
        ELSE 'error' END
        AS freshness
FROM sources GROUP BY table_name, blockchain, event_name
