-- uses: valid_events, coin_prices
WITH minted AS (
    SELECT *, unnest(generate_series(1, (p ->> 'quantity')::INT))::INT AS mint_number
    FROM valid_events
    WHERE event_name = 'EditionMinted' AND TRY_CAST(p ->> 'quantity' AS INT) BETWEEN 1 AND 10000
)
SELECT blockchain, tx_hash, evt_index, mint_number, block_time, contract_address,
    ((p ->> 'priorTokenId')::HUGEINT + mint_number)::VARCHAR AS token_id, p ->> 'buyer' AS buyer,
    (p ->> 'totalPrice')::DOUBLE / 1e18 / (p ->> 'quantity')::INT AS price, price * usd AS price_usd
FROM minted
LEFT JOIN coin_prices ON chain = blockchain AND price_minute = date_trunc('minute', block_time)
