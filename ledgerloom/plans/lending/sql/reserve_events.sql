-- uses: valid_events, asset_units, asset_prices
-- Borrowing events with their token's symbol, size of unit and price.
WITH resolved AS (
    SELECT *,
        if((p ->> 'reserve') = '0x' || repeat('e', 40), '0x' || repeat('0', 40), p ->> 'reserve')
            AS token_address
    FROM valid_events WHERE event_name IN ('Borrow', 'Repay', 'LiquidationCall', 'FlashLoan')
)
SELECT resolved.*, symbol, pow(10, coalesce(decimals, 18)) AS unit, usd
FROM resolved LEFT JOIN asset_units USING (blockchain, token_address)
LEFT JOIN asset_prices ON chain = blockchain AND asset = token_address
    AND price_minute = date_trunc('minute', block_time)
