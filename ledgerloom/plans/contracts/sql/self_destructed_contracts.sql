WITH placed AS (
    SELECT *, (block_number, tx_index, tx_hash, trace_index) AS place
    FROM chain_traces WHERE success
),
created AS (
    SELECT *, place < max(place) OVER (PARTITION BY blockchain, contract_address) AS is_recreated
    FROM placed WHERE trace_type = 'create'
)
SELECT blockchain, contract_address, c.block_time AS created_time, c.tx_hash AS created_tx_hash,
    d.block_time AS destructed_time, d.tx_hash AS destructed_tx_hash,
    c.tx_hash = d.tx_hash AS is_same_tx, is_recreated
FROM created c JOIN placed d USING (blockchain, contract_address)
WHERE d.trace_type = 'suicide' AND d.place > c.place
QUALIFY row_number() OVER (
    PARTITION BY blockchain, contract_address ORDER BY c.place DESC, d.place) = 1
