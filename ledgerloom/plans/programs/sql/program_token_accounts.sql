WITH entries AS (
    SELECT tx_id, block_time, block_slot, tx_index, unnest(account_activity, max_depth := 2),
        generate_subscripts(account_activity, 1) AS place
    FROM program_transactions WHERE success
)
SELECT address, mint, owner_address, block_time AS last_seen
FROM entries WHERE address IS NOT NULL AND mint IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY address ORDER BY block_slot DESC, tx_index DESC, place DESC, tx_id DESC) = 1
