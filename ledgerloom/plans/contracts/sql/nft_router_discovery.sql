-- uses: contract_creations, address_registry, nft_transfers
SELECT c.blockchain, c.contract_address, c.from_address AS deployer, owner_name,
    count(DISTINCT t.tx_hash) FILTER (t.from_address <> c.from_address) AS outside_txs,
    count(DISTINCT n.contract_address) AS collections
FROM contract_creations c
JOIN address_registry r ON r.blockchain = c.blockchain AND r.address = c.from_address
JOIN chain_transactions t ON t.blockchain = c.blockchain AND t.to_address = c.contract_address
LEFT JOIN nft_transfers n ON n.blockchain = t.blockchain AND n.tx_hash = t.tx_hash
WHERE category = 'project_deployer'
GROUP BY ALL HAVING outside_txs > 10 AND collections > 2
