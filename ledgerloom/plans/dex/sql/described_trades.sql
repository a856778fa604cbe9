-- uses: dex_base_trades, dex_pools, token_metadata
-- Trades with everything but their prices.
SELECT t.*, b.symbol AS token_bought_symbol, s.symbol AS token_sold_symbol,
    if(lower(b.symbol) > lower(s.symbol), s.symbol || '-' || b.symbol, b.symbol || '-' || s.symbol)
        AS token_pair,
    token_bought_amount_raw / pow(10, coalesce(amount_decimals, b.decimals)) AS token_bought_amount,
    token_sold_amount_raw / pow(10, coalesce(amount_decimals, s.decimals)) AS token_sold_amount,
    b.is_trusted AS bought_trusted, s.is_trusted AS sold_trusted
FROM dex_base_trades t JOIN dex_pools USING (blockchain, pool_address)
LEFT JOIN token_metadata b
    ON b.blockchain = t.blockchain AND b.contract_address = token_bought_address
LEFT JOIN token_metadata s
    ON s.blockchain = t.blockchain AND s.contract_address = token_sold_address
