-- uses: valid_events, native_payments, address_registry
WITH announced AS (
    SELECT *, p ->> 'pubkey' AS pubkey, p ->> 'credentials' AS credentials,
        (p ->> 'amountGwei')::HUGEINT || '000000000' AS wei,
        row_number() OVER (
            PARTITION BY blockchain, tx_hash, contract_address, wei ORDER BY evt_index)
            AS turn
    FROM valid_events WHERE event_name = 'StakeDeposit'
),
paid AS (
    SELECT blockchain, tx_hash, to_address AS contract_address, value_raw::VARCHAR AS wei,
        from_address AS depositor,
        row_number() OVER (PARTITION BY blockchain, tx_hash, to_address, wei ORDER BY trace_index)
            AS turn
    FROM native_payments
)
SELECT blockchain, tx_hash, evt_index, a.block_number, a.block_time, pubkey,
    (p ->> 'amountGwei')::DOUBLE / 1e9 AS amount_staked, depositor, from_address AS tx_from,
    CASE WHEN credentials LIKE '0x01%' THEN '0x' || right(credentials, 40) END
        AS withdrawal_address,
    (SELECT owner_name FROM address_registry r
        WHERE r.blockchain = a.blockchain AND category = 'staking_entity'
            AND address IN (depositor, from_address, pubkey, credentials)
        ORDER BY list_position([depositor, from_address, pubkey, credentials], address) LIMIT 1
    ) AS entity
FROM announced a JOIN paid USING (blockchain, tx_hash, contract_address, wei, turn)
JOIN chain_transactions USING (blockchain, tx_hash)
