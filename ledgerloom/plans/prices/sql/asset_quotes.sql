-- uses: quotes, chains
SELECT blockchain, contract_address AS token_address, price_minute, price FROM quotes
WHERE blockchain IS NOT NULL AND contract_address <> '0x' || repeat('0', 40)
UNION ALL
SELECT c.blockchain, c.token_address, price_minute, price
FROM quotes q JOIN chains c USING (symbol)
WHERE q.blockchain IS NULL AND q.contract_address IS NULL
