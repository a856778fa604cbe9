-- uses: dex_base_trades
WITH traders AS (
    SELECT blockchain, coalesce(taker, tx_from) AS address,
        list_sort(list(DISTINCT project)) AS projects,
        'Number of DEXs traded on: ' || count(DISTINCT project) AS diversity_label,
        count(DISTINCT tx_hash) / nullif(max(block_time::DATE) - min(block_time::DATE), 0)
            AS trades_per_day
    FROM dex_base_trades GROUP BY ALL
)
SELECT *,
    CASE WHEN trades_per_day >= 1 THEN 'Daily Trader'
        WHEN trades_per_day >= 1 / 7 THEN 'Weekly Trader'
        WHEN trades_per_day >= 1 / 30 THEN 'Monthly Trader'
        WHEN trades_per_day >= 1 / 365 THEN 'Yearly Trader'
        WHEN trades_per_day > 0 THEN 'Sparse Trader' END AS frequency_label
FROM traders
