-- uses: described_trades, asset_prices
SELECT blockchain, tx_hash, evt_index, date_trunc('month', block_time)::DATE AS block_month,
    block_number, block_time, project, pool_version, pool_address, token_bought_address,
    token_sold_address, token_bought_symbol, token_sold_symbol, token_pair, token_bought_amount,
    token_sold_amount,
    coalesce(
        CASE WHEN bought_trusted THEN token_bought_amount * b.usd END,
        CASE WHEN sold_trusted THEN token_sold_amount * s.usd END,
        token_bought_amount * b.usd, token_sold_amount * s.usd) AS amount_usd,
    coalesce(taker, tx_from) AS taker, maker, tx_from
FROM described_trades
LEFT JOIN asset_prices b ON b.chain = blockchain AND b.asset = token_bought_address
    AND b.price_minute = date_trunc('minute', block_time)
LEFT JOIN asset_prices s ON s.chain = blockchain AND s.asset = token_sold_address
    AND s.price_minute = date_trunc('minute', block_time)
