-- uses: trade_sides
-- The exact figures of the hourly prices, and the sorted samples behind their medians.
SELECT blockchain, token_address, date_trunc('hour', block_time) AS block_hour,
    count(*) AS sample_size, list_sort(list(amount_usd / amount)) AS samples
FROM trade_sides WHERE amount_usd > 0 AND amount > 0
GROUP BY ALL HAVING count(*) >= 5
