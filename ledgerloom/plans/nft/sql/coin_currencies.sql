-- uses: token_metadata, chains
-- The native coin of each chain that has events, and its trusted wrapped form.
SELECT m.blockchain, contract_address AS currency_contract
FROM token_metadata m JOIN chains c USING (blockchain)
WHERE is_trusted AND m.symbol = 'W' || c.symbol
UNION
SELECT blockchain, '0x' || repeat('0', 40) FROM chain_transactions
