-- uses: listing_events, coin_prices
WITH reach AS (
    SELECT *,
        unnest(generate_series(block_time::DATE, DATE '2024-03-03', INTERVAL 1 DAY)) AS midnight
    FROM listing_events
),
items AS (
    SELECT blockchain, contract_address, token_id, midnight,
        bool_or(event_name = 'Listed') AS ever_listed,
        last(ask ORDER BY block_number, evt_index, tx_hash, event_name = 'Transfer') AS ask
    FROM reach GROUP BY ALL
)
SELECT blockchain, contract_address, midnight::DATE AS block_date,
    count(*) FILTER (ask > 0) AS listed_items, min(ask) FILTER (ask > 0) AS floor_price,
    min(ask * usd) FILTER (ask > 0) AS floor_price_usd
FROM items LEFT JOIN coin_prices ON chain = blockchain AND price_minute = midnight
WHERE ever_listed GROUP BY ALL
