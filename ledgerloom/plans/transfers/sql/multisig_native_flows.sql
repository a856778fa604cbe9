-- uses: valid_events, native_payments, coin_prices
WITH wallets AS (
    SELECT DISTINCT blockchain, p ->> 'wallet' AS wallet_address
    FROM valid_events WHERE event_name = 'WalletCreated'
)
SELECT blockchain, tx_hash, trace_index, wallet_address, block_time,
    if(wallet_address = to_address, from_address, to_address) AS counterparty,
    if(wallet_address = to_address, value_raw, -value_raw) AS amount_raw,
    amount_raw / 1e18 * usd AS amount_usd
FROM native_payments JOIN wallets USING (blockchain)
LEFT JOIN coin_prices ON chain = blockchain AND price_minute = date_trunc('minute', block_time)
WHERE to_address <> from_address AND wallet_address IN (from_address, to_address)
