-- uses: distinct_token_events
WITH transfers AS (
    SELECT *, block_time::DATE AS block_date,
        max(loaded_at) OVER (PARTITION BY blockchain, block_time::DATE) AS last_load
    FROM distinct_token_events WHERE token_standard = 'erc20' AND event_name = 'Transfer'
)
SELECT blockchain, block_date, contract_address, count(*) AS transfers,
    count(DISTINCT from_address) AS senders, if(last_load >= '2024-02-20', 2, 1) AS revision
FROM transfers GROUP BY ALL
