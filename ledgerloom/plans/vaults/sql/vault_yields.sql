-- uses: valid_events
WITH ratios AS (
    SELECT *, coalesce(
        (p ->> 'totalDeposits')::DOUBLE / nullif((p ->> 'totalSupply')::DOUBLE, 0), 1) AS ratio
    FROM valid_events WHERE event_name = 'Reinvest'
),
steps AS (
    SELECT *, row_number() OVER vault AS n, ratio > 0 AND lag(ratio) OVER vault > 0 AS has_step,
        ratio / lag(ratio) OVER vault AS growth,
        epoch(block_time - lag(block_time) OVER vault) AS gap
    FROM ratios
    WINDOW vault AS (
        PARTITION BY blockchain, contract_address ORDER BY block_number, evt_index, tx_hash)
),
weighted AS (
    SELECT blockchain, contract_address, e.n, s.growth, s.gap,
        pow(2, row_number() OVER (PARTITION BY blockchain, contract_address, e.n ORDER BY s.n)) AS w
    FROM steps e JOIN steps s USING (blockchain, contract_address)
    WHERE s.has_step AND s.n BETWEEN e.n - 24 AND e.n
),
means AS (
    SELECT blockchain, contract_address, n, sum(growth * w ORDER BY w) / sum(w) AS g,
        sum(gap * w) / sum(w) AS t
    FROM weighted GROUP BY ALL
)
SELECT blockchain, tx_hash, evt_index, contract_address, block_time, ratio,
    CASE WHEN t > 0 THEN least(pow(g, 31536000 / t) - 1, 999999999) END AS apy
FROM steps LEFT JOIN means USING (blockchain, contract_address, n)
