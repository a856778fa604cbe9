-- uses: native_payments
SELECT blockchain, coalesce(p.to_address, contract_address) AS address, p.from_address AS funder,
    t.from_address AS executed_by, p.block_number, p.block_time, tx_hash
FROM native_payments p JOIN chain_transactions t USING (blockchain, tx_hash)
WHERE address IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY blockchain, address ORDER BY p.block_number, p.tx_index, tx_hash, trace_index) = 1
