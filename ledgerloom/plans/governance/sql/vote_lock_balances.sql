-- uses: valid_events
WITH reach AS (
    SELECT *, event_name = 'LockDeposit' AS is_deposit, (p ->> 'amount')::BIGNUM AS amount,
        unnest(generate_series(block_time::DATE, DATE '2025-03-03', INTERVAL 1 DAY))::DATE
            AS block_date
    FROM valid_events WHERE event_name IN ('LockDeposit', 'LockWithdraw')
),
days AS (
    SELECT blockchain, contract_address, p ->> 'user' AS wallet_address, block_date,
        sum(if(is_deposit, amount, -amount))::DOUBLE / 1e18 AS locked_amount,
        (last(p ->> 'unlockTime' ORDER BY block_number, evt_index, tx_hash) FILTER (is_deposit))
            ::DECIMAL(38, 0) AS unlock_epoch
    FROM reach GROUP BY ALL HAVING bool_or(is_deposit)
)
SELECT *,
    if(locked_amount > 0 AND unlock_epoch > epoch(block_date + 1),
        locked_amount * (unlock_epoch - epoch(block_date + 1)) / 31536000, 0) AS voting_power
FROM days
