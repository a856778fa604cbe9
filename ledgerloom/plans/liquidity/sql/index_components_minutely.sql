-- uses: valid_events
WITH updates AS (
    SELECT blockchain, contract_address, date_trunc('minute', block_time) AS block_minute,
        p ->> 'series' AS series, (p ->> 'amount')::DOUBLE / 1e18 AS amount,
        row_number() OVER (ORDER BY block_number, evt_index, tx_hash) AS place
    FROM valid_events WHERE event_name = 'IndexState' AND series IN ('pool', 'reserved', 'short')
),
grid AS (
    SELECT blockchain, contract_address,
        unnest(generate_series(min(block_minute), TIMESTAMP '2024-03-03 12:00', INTERVAL 1 MINUTE))
            AS block_minute
    FROM updates GROUP BY blockchain, contract_address
)
SELECT DISTINCT grid.*,
    coalesce(arg_max(amount, place) FILTER (series = 'pool') OVER w, 0) AS pool_amount,
    coalesce(arg_max(amount, place) FILTER (series = 'reserved') OVER w, 0) AS reserved_amount,
    coalesce(arg_max(amount, place) FILTER (series = 'short') OVER w, 0) AS short_amount
FROM grid LEFT JOIN updates USING (blockchain, contract_address, block_minute)
WINDOW w AS (PARTITION BY blockchain, contract_address ORDER BY block_minute)
