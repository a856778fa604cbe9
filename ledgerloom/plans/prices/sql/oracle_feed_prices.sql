-- uses: valid_events
WITH blocks AS (
    SELECT blockchain, contract_address, p ->> 'feed' AS feed,
        date_trunc('hour', block_time) AS block_hour, block_number,
        avg((p ->> 'answer')::DOUBLE / pow(10, (p ->> 'decimals')::DOUBLE)) AS price
    FROM valid_events
    WHERE event_name = 'AnswerUpdated' AND TRY_CAST(p ->> 'decimals' AS DOUBLE) BETWEEN 0 AND 38
    GROUP BY ALL
)
SELECT blockchain, contract_address, feed, block_hour, string_split(feed, ' / ')[1] AS base_asset,
    string_split(feed, ' / ')[2] AS quote_asset, avg(price) AS price_mean, count(*) AS blocks
FROM blocks GROUP BY ALL
