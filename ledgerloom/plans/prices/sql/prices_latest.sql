-- uses: quotes
SELECT blockchain, contract_address, symbol, price_minute, price, decimals,
    price_minute >= '2024-03-01' AS is_recent
FROM quotes
QUALIFY price_minute = max(price_minute) OVER (PARTITION BY blockchain, contract_address, symbol)
