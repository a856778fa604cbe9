-- uses: token_metadata, chains
SELECT blockchain, contract_address AS token_address, symbol, decimals FROM token_metadata
WHERE contract_address <> '0x' || repeat('0', 40)
UNION ALL
SELECT blockchain, token_address, symbol, decimals FROM chains
