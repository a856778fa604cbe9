-- uses: staking_deposits
WITH validators AS (
    SELECT blockchain, pubkey, max(entity) AS validator_entity,
        row_number() OVER (PARTITION BY blockchain ORDER BY min((block_number, evt_index, tx_hash)))
            - 1 AS validator_index
    FROM staking_deposits GROUP BY blockchain, pubkey
),
withdrawn AS (
    SELECT blockchain, block_number, block_time, unnest(withdrawals, max_depth := 2),
        generate_subscripts(withdrawals, 1)::INT - 1 AS item_index
    FROM chain_blocks
)
SELECT blockchain, 'deposit' AS flow_type, block_number, tx_hash, evt_index AS item_index,
    block_time, validator_index, pubkey, validator_entity, amount_staked, 0 AS amount_full,
    0 AS amount_partial
FROM staking_deposits JOIN validators USING (blockchain, pubkey)
UNION ALL
SELECT blockchain, 'withdrawal', block_number, NULL, item_index, block_time, validator_index,
    pubkey, validator_entity, 0, CASE WHEN a > 32 THEN 32 WHEN a >= 20 THEN a END,
    CASE WHEN a > 32 THEN a - 32 WHEN a < 20 THEN a END
FROM (SELECT *, amount_gwei / 1e9 AS a FROM withdrawn)
JOIN validators USING (blockchain, validator_index)
