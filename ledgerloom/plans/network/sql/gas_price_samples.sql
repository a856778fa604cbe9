-- The exact figures of each minute's gas prices, and the sorted samples behind its quantiles.
SELECT blockchain, date_trunc('minute', block_time) AS block_minute, count(*) AS tx_count,
    min(gas_price / 1e9) AS gas_min, max(gas_price / 1e9) AS gas_max,
    avg(gas_price / 1e9) AS gas_mean, list_sort(list(gas_price / 1e9)) AS samples
FROM chain_transactions GROUP BY ALL
