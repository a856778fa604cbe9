-- uses: contract_creations
WITH contracts AS (SELECT (blockchain, contract_address) FROM contract_creations),
flagged AS (
    SELECT *, date_trunc('hour', block_time) AS block_hour,
        block_hour = min(block_hour) OVER (PARTITION BY blockchain, from_address) AS from_is_new,
        block_hour = min(block_hour) OVER (PARTITION BY blockchain, to_address) AS to_is_new,
        (blockchain, from_address) IN (FROM contracts) AS from_is_contract,
        (blockchain, to_address) IN (FROM contracts) AS to_is_contract
    FROM chain_transactions
)
SELECT blockchain, block_hour, from_address, to_address, count(*) AS tx_count,
    avg(success::INT) AS tx_success_rate, from_is_new, to_is_new, from_is_contract, to_is_contract
FROM flagged WHERE to_address IS NOT NULL GROUP BY ALL
