-- uses: quotes
SELECT blockchain, contract_address, symbol, price_minute::DATE AS price_date,
    arg_min(price, price_minute) AS price_open, max(price) AS price_high, min(price) AS price_low,
    arg_max(price, price_minute) AS price_close, avg(price) AS price_mean, count(*) AS quotes
FROM quotes WHERE price_minute < '2024-03-03' GROUP BY ALL
