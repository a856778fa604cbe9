-- uses: dex_trades
SELECT *, true AS is_bought, token_bought_address AS token_address, token_bought_amount AS amount,
    token_sold_address AS other_token
FROM dex_trades
UNION ALL
SELECT *, false, token_sold_address, token_sold_amount, token_bought_address FROM dex_trades
