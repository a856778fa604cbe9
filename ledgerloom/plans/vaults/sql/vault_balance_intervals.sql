-- uses: vault_event_balances
SELECT blockchain, tx_hash, evt_index, contract_address, block_time AS from_time,
    coalesce(next_time - INTERVAL 1 MILLISECOND, '2099-12-31') AS to_time, balance_raw
FROM vault_event_balances WHERE to_time >= from_time
