-- uses: valid_events, asset_units, asset_prices
WITH book AS (SELECT *, p ->> 'offerId' AS offer_id FROM valid_events),
made AS (
    SELECT *, p ->> 'sellToken' AS token_address FROM book WHERE event_name = 'OfferMade'
    QUALIFY row_number() OVER (PARTITION BY blockchain, contract_address, offer_id
        ORDER BY block_number, evt_index, tx_hash) = 1
),
outcomes AS (
    SELECT blockchain, contract_address, offer_id,
        count(*) FILTER (event_name = 'OfferTaken') AS fills,
        sum(if(event_name = 'OfferTaken', p ->> 'sellAmount', '0')::BIGNUM) AS sold,
        sum(if(event_name = 'OfferTaken', p ->> 'buyAmount', '0')::BIGNUM) AS bought,
        bool_or(event_name = 'OfferCancelled') AS is_cancelled
    FROM book GROUP BY ALL
)
SELECT blockchain, contract_address, offer_id, p ->> 'maker' AS maker,
    made.block_time AS created_time, (p ->> 'sellAmount')::DECIMAL(38, 0) AS sell_amount_raw, fills,
    TRY_CAST(sold::VARCHAR AS DECIMAL(38, 0)) AS sold_raw,
    TRY_CAST(bought::VARCHAR AS DECIMAL(38, 0)) AS bought_raw,
    CASE WHEN is_cancelled THEN 'cancelled'
        WHEN (sold - (p ->> 'sellAmount')::BIGNUM)::DOUBLE >= 0 THEN 'filled'
        ELSE 'open' END AS offer_state,
    sell_amount_raw / pow(10, decimals) * usd AS offer_usd, gas_price / 1e18 * gas_used AS tx_cost
FROM made JOIN outcomes USING (blockchain, contract_address, offer_id)
LEFT JOIN chain_transactions USING (blockchain, tx_hash)
LEFT JOIN asset_units USING (blockchain, token_address)
LEFT JOIN asset_prices ON chain = blockchain AND asset = token_address
    AND price_minute = date_trunc('minute', made.block_time)
