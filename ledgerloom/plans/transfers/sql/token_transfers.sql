-- uses: base_transfers, token_metadata, asset_prices, chains
SELECT t.blockchain, tx_hash, evt_index, trace_index, block_time, t.token_standard,
    t.contract_address, from_address, to_address, coalesce(c.symbol, m.symbol) AS symbol,
    amount_raw, amount_raw / pow(10, if(t.token_standard = 'native', 18, m.decimals)) AS amount,
    usd AS price_usd, CASE WHEN amount * usd < 25e9 THEN amount * usd END AS amount_usd
FROM base_transfers t LEFT JOIN token_metadata m USING (blockchain, contract_address)
LEFT JOIN chains c ON c.blockchain = t.blockchain AND t.token_standard = 'native'
LEFT JOIN asset_prices ON chain = t.blockchain AND price_minute = date_trunc('minute', block_time)
    AND asset = coalesce(c.token_address, t.contract_address)
