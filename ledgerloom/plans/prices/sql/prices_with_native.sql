-- uses: asset_prices
SELECT chain AS blockchain, asset AS token_address, price_minute, usd AS price FROM asset_prices
