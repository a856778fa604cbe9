-- uses: asset_quotes
SELECT blockchain, token_address, price_minute::DATE AS block_date, avg(price) AS mean_usd,
    median(price) AS median_usd, max(price) AS highest_usd
FROM asset_quotes GROUP BY ALL
