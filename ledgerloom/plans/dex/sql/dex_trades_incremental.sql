-- uses: described_trades, quotes
WITH last_writes AS (
    SELECT blockchain, tx_hash, evt_index, max(run_time) AS written_at
    FROM swap_events JOIN generate_series(
        TIMESTAMP '2024-02-29 12:00', TIMESTAMP '2024-03-03 12:00', INTERVAL 1 DAY) r(run_time)
        ON loaded_at <= run_time
        AND (run_time = '2024-02-29 12:00' OR block_time >= run_time::DATE - 1)
    GROUP BY ALL
),
valued AS (
    SELECT t.*, written_at,
        max(token_bought_amount * price) FILTER (contract_address = token_bought_address) AS bought,
        max(token_sold_amount * price) FILTER (contract_address = token_sold_address) AS sold
    FROM described_trades t JOIN last_writes USING (blockchain, tx_hash, evt_index)
    LEFT JOIN quotes q ON q.blockchain = t.blockchain AND loaded_at <= written_at
        AND price_minute = date_trunc('minute', block_time)
    GROUP BY ALL
)
SELECT blockchain, tx_hash, evt_index, block_time, project, token_pair,
    coalesce(if(bought_trusted, bought, NULL), if(sold_trusted, sold, NULL), bought, sold)
        AS amount_usd,
    written_at
FROM valued
