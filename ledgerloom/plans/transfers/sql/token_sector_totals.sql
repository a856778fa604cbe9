-- uses: token_transfers, balance_snapshots_daily
SELECT blockchain, block_date, count(tx_hash) AS transfers, count(amount_usd) AS priced_transfers,
    sum(amount_usd) AS volume_usd, count(wallet_address) AS snapshots,
    count(*) FILTER (balance_raw > 0) AS positive_snapshots
FROM (SELECT *, block_time::DATE AS block_date FROM token_transfers
    UNION ALL BY NAME FROM balance_snapshots_daily)
GROUP BY ALL
