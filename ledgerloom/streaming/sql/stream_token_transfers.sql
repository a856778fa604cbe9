-- uses: distinct_token_events, token_metadata, asset_prices
WITH scaled AS (
    SELECT blockchain, tx_hash, evt_index, block_time, contract_address, from_address, to_address,
        symbol, amount / pow(10, decimals) AS amount
    FROM distinct_token_events e LEFT JOIN token_metadata USING (blockchain, contract_address)
    WHERE e.token_standard = 'erc20' AND event_name = 'Transfer'
)
SELECT scaled.*, CASE WHEN amount * usd < 25e9 THEN amount * usd END AS amount_usd
FROM scaled LEFT JOIN asset_prices ON chain = blockchain AND asset = contract_address
    AND price_minute = date_trunc('minute', block_time)
