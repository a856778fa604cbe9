-- uses: valid_events
-- Every vault event with the balance after it.
WITH moves AS (
    SELECT *, (block_number, evt_index, tx_hash) AS place,
        CASE event_name WHEN 'Reinvest' THEN (p ->> 'totalDeposits')::HUGEINT
            WHEN 'VaultDeposit' THEN (p ->> 'amount')::HUGEINT
            ELSE -(p ->> 'amount')::HUGEINT END AS amount,
        count(*) FILTER (event_name = 'Reinvest') OVER vault AS resets,
        lead(block_time) OVER vault AS next_time
    FROM valid_events WHERE event_name IN ('VaultDeposit', 'VaultWithdraw', 'Reinvest')
    WINDOW vault AS (PARTITION BY blockchain, contract_address ORDER BY place)
)
SELECT *, TRY_CAST((sum(amount::VARCHAR::BIGNUM) OVER (
    PARTITION BY blockchain, contract_address, resets ORDER BY place))::VARCHAR AS DECIMAL(38, 0)
) AS balance_raw
FROM moves
