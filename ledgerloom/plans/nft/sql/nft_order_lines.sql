-- uses: valid_events
WITH sides AS (
    SELECT *, json_extract(p, '$.' || side)::JSON[] AS items
    FROM valid_events, (VALUES ('offer'), ('consideration')) s(side)
    WHERE event_name = 'OrderFulfilled'
),
lines AS (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM sides)
SELECT blockchain, tx_hash, evt_index, side, place::INT AS line_index, block_number, block_time,
    project, p ->> 'offerer' AS offerer, if(side = 'offer', p, item) ->> 'recipient' AS recipient,
    CASE item ->> 'itemType' WHEN '0' THEN 'native' WHEN '1' THEN 'erc20' WHEN '2' THEN 'erc721'
        WHEN '3' THEN 'erc1155' END AS token_standard,
    item ->> 'token' AS token_address, item ->> 'identifier' AS identifier,
    CASE WHEN regexp_full_match(item ->> 'amount', '-?[0-9]{1,38}')
        THEN (item ->> 'amount')::DECIMAL(38, 0) END AS amount_raw
FROM lines
