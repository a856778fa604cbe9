WITH swaps AS (
    SELECT count(*) OVER (PARTITION BY blockchain, tx_hash, evt_index) > 1 AS swap_key_unique,
        recipient IS NULL AS swap_recipient_filled,
        (blockchain, contract_address)
            NOT IN (SELECT (blockchain, pool_address) FROM pool_creations)
            AS swap_pool_known
    FROM swap_events
),
tokens AS (
    SELECT token_standard NOT IN ('erc20', 'erc721', 'erc1155') AS token_standard_accepted,
        NOT regexp_full_match(amount_raw, '[0-9]{1,38}|-0{1,38}') AS token_amount_usable,
        to_address = '0x' || repeat('0', 40) AS token_recipient_not_zero,
        (blockchain, tx_hash) NOT IN (SELECT (blockchain, tx_hash) FROM chain_transactions)
            AS token_transaction_known
    FROM token_events
),
transactions AS (
    SELECT (blockchain, block_number) NOT IN (SELECT (blockchain, block_number) FROM chain_blocks)
            AS transaction_block_known,
        gas_used < 0 OR gas_used > gas_limit AS transaction_gas_in_range
    FROM chain_transactions
),
counts AS (
    SELECT count(*) AS checked_rows, count(nullif(COLUMNS('.*'), false)) AS "\0" FROM swaps
    UNION ALL BY NAME
    SELECT count(*) AS checked_rows, count(nullif(COLUMNS('.*'), false)) AS "\0" FROM tokens
    UNION ALL BY NAME
    SELECT count(*) AS checked_rows, count(nullif(COLUMNS('.*'), false)) AS "\0" FROM transactions
)
SELECT check_name, checked_rows, failing_rows, failing_rows = 0 AS passed
FROM counts UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (checked_rows))))
