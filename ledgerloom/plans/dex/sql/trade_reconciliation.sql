-- uses: dex_trades
WITH swaps AS (
    SELECT blockchain, block_time::DATE AS block_date, count(*) AS source_rows,
        count(DISTINCT (tx_hash, evt_index)) AS distinct_swaps
    FROM swap_events GROUP BY ALL
)
SELECT s.*, count(tx_hash) AS trades, trades = distinct_swaps AS counts_match,
    trades - count(amount_usd) AS unpriced_trades, 20 * unpriced_trades <= trades AS pricing_ok,
    coalesce(sum(amount_usd), 0) AS control_total_usd
FROM swaps s LEFT JOIN dex_trades t ON t.blockchain = s.blockchain AND block_time::DATE = block_date
GROUP BY s.blockchain, block_date, source_rows, distinct_swaps
