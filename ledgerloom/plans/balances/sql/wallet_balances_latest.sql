-- uses: rolling_balances_hourly, noncompliant_tokens, token_metadata, asset_prices
SELECT r.blockchain, wallet_address, token_address, symbol, block_hour AS last_change_hour,
    balance_raw, balance, balance * usd AS balance_usd
FROM rolling_balances_hourly r ANTI JOIN noncompliant_tokens USING (blockchain, token_address)
LEFT JOIN token_metadata m ON m.blockchain = r.blockchain AND contract_address = token_address
LEFT JOIN asset_prices
    ON chain = r.blockchain AND asset = token_address AND price_minute = '2024-03-03 11:50'
WHERE recency_index = 1
