-- uses: asset_prices
SELECT chain, price_minute, usd FROM asset_prices WHERE asset = '0x' || repeat('0', 40)
