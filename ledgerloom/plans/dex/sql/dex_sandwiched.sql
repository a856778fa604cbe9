-- uses: dex_sandwiches, dex_trades
SELECT blockchain, t.tx_hash, t.evt_index, block_number, pool_address, t.tx_from,
    t.token_bought_address, t.token_sold_address, t.amount_usd,
    bool_or(t.tx_from <> f.tx_from) AS is_victim
FROM dex_sandwiches f JOIN dex_sandwiches b USING (blockchain, block_number, pool_address)
JOIN dex_trades t USING (blockchain, block_number, pool_address)
WHERE f.tx_from = b.tx_from AND f.tx_hash <> b.tx_hash AND b.evt_index > f.evt_index + 1
    AND b.token_sold_address = f.token_bought_address
    AND b.token_bought_address = f.token_sold_address
    AND t.evt_index BETWEEN f.evt_index AND b.evt_index
    AND t.token_bought_address = f.token_bought_address
    AND t.token_sold_address = f.token_sold_address
GROUP BY ALL
