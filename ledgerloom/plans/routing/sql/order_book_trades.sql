-- uses: valid_events, asset_units, asset_prices
WITH book AS (SELECT *, p ->> 'offerId' AS offer_id FROM valid_events),
made AS (
    SELECT blockchain, contract_address, offer_id, p ->> 'maker' AS maker,
        p ->> 'sellToken' AS token_address
    FROM book WHERE event_name = 'OfferMade'
    QUALIFY row_number() OVER (PARTITION BY blockchain, contract_address, offer_id
        ORDER BY block_number, evt_index, tx_hash) = 1
)
SELECT blockchain, tx_hash, evt_index, f.block_number, f.block_time, project, contract_address,
    offer_id, maker, from_address AS taker, token_address AS token_bought_address,
    symbol AS token_bought_symbol, (p ->> 'sellAmount')::DECIMAL(38, 0) AS token_bought_amount_raw,
    (p ->> 'buyAmount')::DECIMAL(38, 0) AS token_sold_amount_raw,
    token_bought_amount_raw / pow(10, decimals) AS token_bought_amount,
    token_bought_amount * usd AS amount_usd
FROM book f JOIN chain_transactions USING (blockchain, tx_hash)
LEFT JOIN made USING (blockchain, contract_address, offer_id)
LEFT JOIN asset_units USING (blockchain, token_address)
LEFT JOIN asset_prices ON chain = blockchain AND asset = token_address
    AND price_minute = date_trunc('minute', f.block_time)
WHERE event_name = 'OfferTaken'
