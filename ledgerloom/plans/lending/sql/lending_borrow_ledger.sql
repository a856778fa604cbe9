-- uses: reserve_events
SELECT blockchain, tx_hash, evt_index, block_time, project,
    if(event_name = 'LiquidationCall', 'borrow_liquidation', lower(event_name)) AS transaction_type,
    CASE event_name || (p ->> 'rateMode') WHEN 'Borrow1' THEN 'stable'
        WHEN 'Borrow2' THEN 'variable' END AS loan_type,
    token_address, symbol, p ->> 'user' AS borrower,
    CASE event_name WHEN 'Repay' THEN p ->> 'repayer'
        WHEN 'LiquidationCall' THEN p ->> 'liquidator' END AS repayer,
    if(event_name = 'Borrow', 1, -1) * (p ->> 'amount')::DOUBLE / unit AS amount,
    amount * usd AS amount_usd
FROM reserve_events WHERE event_name <> 'FlashLoan'
