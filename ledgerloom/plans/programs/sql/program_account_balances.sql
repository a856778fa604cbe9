WITH entries AS (
    SELECT tx_id, block_time::DATE AS block_date, block_slot, tx_index,
        unnest(account_activity, max_depth := 2), generate_subscripts(account_activity, 1) AS place
    FROM program_transactions WHERE success
)
SELECT address, block_date, mint, owner_address, post_balance AS balance_raw, block_slot,
    block_date = max(block_date) OVER (PARTITION BY address) AS is_latest
FROM entries WHERE address IS NOT NULL AND pre_balance <> post_balance
QUALIFY row_number() OVER (PARTITION BY address, block_date
    ORDER BY block_slot DESC, tx_index DESC, place DESC, tx_id DESC) = 1
