-- uses: dex_trades
SELECT blockchain, project, block_month, count(*) AS trades, count(amount_usd) AS priced_trades,
    count(DISTINCT taker) AS takers, sum(amount_usd) AS volume_usd
FROM dex_trades GROUP BY ALL
