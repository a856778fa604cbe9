-- uses: valid_events, coin_prices
SELECT blockchain, tx_hash, evt_index, e.block_time, p ->> 'opHash' AS op_hash,
    p ->> 'sender' AS sender, p ->> 'paymaster' AS paymaster, (p ->> 'success') = 'true' AS success,
    (p ->> 'gasCost')::DOUBLE / 1e18 AS op_fee, op_fee * usd AS op_fee_usd, from_address AS bundler,
    gas_price / 1e18 * gas_used AS tx_fee, tx_fee * usd AS tx_fee_usd
FROM valid_events e LEFT JOIN chain_transactions USING (blockchain, tx_hash)
LEFT JOIN coin_prices ON chain = blockchain AND price_minute = date_trunc('minute', e.block_time)
WHERE event_name = 'UserOperation'
