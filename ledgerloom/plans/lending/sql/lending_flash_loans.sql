-- uses: reserve_events
SELECT blockchain, tx_hash, evt_index, block_time, project, p ->> 'user' AS recipient,
    token_address, (p ->> 'amount')::DOUBLE / unit AS amount,
    (p ->> 'premium')::DOUBLE / unit AS fee, amount * usd AS amount_usd
FROM reserve_events WHERE event_name = 'FlashLoan' AND (p ->> 'amount')::DOUBLE > 0
