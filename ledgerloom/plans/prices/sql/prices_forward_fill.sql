-- uses: quotes
SELECT blockchain, contract_address, symbol, price_minute, price, false AS is_filled
FROM quotes WHERE price_minute <= '2024-03-03 11:00'
UNION ALL
SELECT blockchain, contract_address, symbol, open_minute, arg_max(price, price_minute),
    max(price_minute) < open_minute
FROM quotes JOIN generate_series(
    TIMESTAMP '2024-03-03 11:01', TIMESTAMP '2024-03-03 12:00', INTERVAL 1 MINUTE) m(open_minute)
    ON price_minute BETWEEN '2024-03-03 11:00' AND open_minute
GROUP BY blockchain, contract_address, symbol, open_minute
