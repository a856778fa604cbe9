-- uses: asset_quotes
SELECT blockchain AS chain, token_address AS asset, price_minute, max(price) AS usd
FROM asset_quotes GROUP BY ALL
