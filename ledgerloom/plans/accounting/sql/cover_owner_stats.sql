-- uses: valid_events, asset_units, asset_day_prices
WITH allocations AS (
    SELECT *, (contract_address, p ->> 'coverId') AS cover, p ->> 'token' AS token_address,
        block_time::DATE AS block_date,
        (sum((p ->> 'allocation')::BIGNUM) OVER (PARTITION BY blockchain, cover))::DOUBLE AS total
    FROM valid_events WHERE event_name = 'CoverAllocated'
),
valued AS (
    SELECT *, (p ->> 'sumAssured')::DOUBLE / pow(10, decimals)
        * (p ->> 'allocation')::DOUBLE / nullif(total, 0) * mean_usd AS worth
    FROM allocations LEFT JOIN asset_units USING (blockchain, token_address)
    LEFT JOIN asset_day_prices USING (blockchain, token_address, block_date)
)
SELECT blockchain, p ->> 'owner' AS owner_address, p ->> 'pool' AS pool_address,
    count(DISTINCT cover) AS covers, min(block_date) AS first_date, max(block_date) AS last_date,
    sum(worth) AS cover_usd, median(worth) AS median_cover_usd
FROM valued GROUP BY ALL
