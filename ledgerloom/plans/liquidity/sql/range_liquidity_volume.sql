-- uses: valid_events
WITH moves AS (
    SELECT *, (block_number, evt_index, tx_hash) AS place,
        lag(tick) OVER (PARTITION BY blockchain, contract_address ORDER BY place) AS tick_before
    FROM (SELECT DISTINCT * FROM swap_events WHERE tick BETWEEN -887272 AND 887272)
),
positions AS (
    SELECT blockchain, m.tx_hash, m.evt_index, p ->> 'owner' AS owner_address, contract_address,
        (p ->> 'tickLower')::HUGEINT AS tick_lower, (p ->> 'tickUpper')::HUGEINT AS tick_upper,
        greatest(least(tick, tick_before), tick_lower) AS a,
        least(greatest(tick, tick_before), tick_upper) AS b,
        sum((p ->> 'liquidity')::BIGNUM)::DOUBLE AS liquidity
    FROM moves m JOIN valid_events e USING (blockchain, contract_address)
    WHERE event_name = 'RangeChanged' AND tick_before IS NOT NULL
        AND (e.block_number, e.evt_index, e.tx_hash) < place
    GROUP BY ALL
)
SELECT blockchain, tx_hash, evt_index, owner_address, contract_address AS pool_address,
    count(*) AS positions,
    sum(liquidity * (1 / pow(1.0001, a / 2) - 1 / pow(1.0001, b / 2))) AS volume0_raw,
    sum(liquidity * (pow(1.0001, b / 2) - pow(1.0001, a / 2))) AS volume1_raw
FROM positions WHERE liquidity > 0 AND a < b GROUP BY ALL
