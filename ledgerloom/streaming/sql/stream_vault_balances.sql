-- uses: vault_event_balances
SELECT blockchain, contract_address, last(balance_raw ORDER BY place) AS balance_raw,
    count(*) AS event_count, max(block_number) AS last_block_number
FROM vault_event_balances GROUP BY ALL
