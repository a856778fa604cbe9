-- uses: first_settlements, asset_units, asset_prices
-- Auction trades, with the four amounts whose 76-digit products give the surplus.
WITH turns AS (
    SELECT DISTINCT blockchain, tx_hash, evt_index,
        dense_rank() OVER (PARTITION BY blockchain, tx_hash ORDER BY evt_index) - 1 AS turn
    FROM decoded_events WHERE event_name = 'AuctionTrade'
),
paired AS MATERIALIZED (
    SELECT *, json_extract(settlement, '$.orders[' || turn || ']') AS terms,
        [CASE WHEN regexp_full_match(x, '-?[0-9]{1,38}') THEN x::DECIMAL(38, 0) END
            FOR x IN json_extract_string(terms, ['sellAmount', 'buyAmount', 'validTo', 'flags'])
        ] AS o,
        (p ->> 'sellAmount')::DECIMAL(38, 0) AS s, (p ->> 'buyAmount')::DECIMAL(38, 0) AS b
    FROM valid_events JOIN turns USING (blockchain, tx_hash, evt_index)
    JOIN first_settlements USING (blockchain, tx_hash)
    WHERE list_count(o) = 4 AND list_min(o) >= 0
),
valued AS (
    SELECT blockchain, tx_hash, evt_index, max(raw / pow(10, decimals) * usd) AS usd_value
    FROM (
        SELECT *, unnest([p ->> 'sellToken', p ->> 'buyToken']) AS token_address,
            unnest([s, b]) AS raw
        FROM paired
    ) JOIN asset_units USING (blockchain, token_address)
    JOIN asset_prices ON chain = blockchain AND asset = token_address
        AND price_minute = date_trunc('minute', block_time)
    GROUP BY ALL
)
SELECT blockchain, tx_hash, evt_index, block_time, p ->> 'orderUid' AS order_uid,
    if(o[4] % 2 = 0, 'SELL', 'BUY') AS order_type, (o[4]::HUGEINT & 2) = 2 AS partial_fill,
    if(o[4] % 2 = 0, s / nullif(o[1], 0), b / nullif(o[2], 0)) AS fill_proportion,
    CASE WHEN o[3] < 4294967296 THEN make_timestamp(o[3]::BIGINT * 1000000) END AS valid_to,
    usd_value, [s, b, o[1], o[2]] AS amounts
FROM paired LEFT JOIN valued USING (blockchain, tx_hash, evt_index)
