-- uses: contract_creations
WITH gaps AS (
    SELECT blockchain, date_trunc('hour', block_time) AS block_hour,
        epoch(block_time - lag(block_time) OVER (PARTITION BY blockchain ORDER BY block_time))
            AS gap
    FROM chain_blocks
),
sent AS (
    SELECT *, min(block_time) OVER (PARTITION BY blockchain, from_address) AS first_seen
    FROM chain_transactions
),
traffic AS (
    SELECT blockchain, date_trunc('hour', block_time) AS block_hour, count(*) AS tx_count,
        count(*) FILTER (success) AS tx_success_count, avg(success::INT) AS tx_success_rate,
        count(*) / 3600 AS tx_per_second,
        nullif(count(DISTINCT from_address) FILTER (block_time = first_seen), 0) AS new_addresses
    FROM sent GROUP BY ALL
),
created AS (
    SELECT blockchain, date_trunc('hour', block_time) AS block_hour,
        count(DISTINCT contract_address) AS new_contracts
    FROM contract_creations GROUP BY ALL
)
SELECT * FROM (SELECT blockchain, block_hour, avg(gap) AS mean_block_seconds FROM gaps GROUP BY ALL)
LEFT JOIN traffic USING (blockchain, block_hour) LEFT JOIN created USING (blockchain, block_hour)
