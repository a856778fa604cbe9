-- uses: contract_creations, address_registry
WITH RECURSIVE counted AS (
    SELECT * FROM contract_creations
    QUALIFY row_number() OVER (PARTITION BY blockchain, contract_address
        ORDER BY block_number DESC, tx_index DESC, tx_hash DESC, trace_index DESC) = 1
),
shared AS (
    SELECT (blockchain, address) FROM address_registry WHERE category = 'deterministic_deployer'
),
climbs AS (
    SELECT blockchain, contract_address, [from_address] AS lineage FROM counted
    UNION ALL
    SELECT c.blockchain, c.contract_address, list_append(lineage, f.from_address)
    FROM climbs c JOIN counted f ON f.blockchain = c.blockchain AND f.contract_address = lineage[-1]
    WHERE len(lineage) < 6 AND (c.blockchain, lineage[-1]) NOT IN (FROM shared)
),
tops AS (
    SELECT blockchain, contract_address, arg_max(lineage, len(lineage)) AS lineage
    FROM climbs GROUP BY ALL
)
SELECT blockchain, contract_address, c.block_time AS created_time, tx_hash AS created_tx_hash,
    c.from_address AS deployer, lineage,
    if((blockchain, lineage[-1]) IN (FROM shared), t.from_address, lineage[-1]) AS creator_address,
    octet_length(byte_code)::INT AS code_bytes,
    CASE WHEN byte_code IS NOT NULL THEN row_number() OVER (PARTITION BY blockchain, byte_code
        ORDER BY c.block_number, c.tx_index, tx_hash, trace_index) END AS code_deploy_rank
FROM counted c JOIN tops USING (blockchain, contract_address)
LEFT JOIN chain_transactions t USING (blockchain, tx_hash)
