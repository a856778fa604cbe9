-- uses: program_instructions
WITH steps AS (
    SELECT *, (block_slot, tx_index, instruction_number, tx_id) AS place FROM program_instructions
    WHERE from_account IS NOT NULL AND to_account IS NOT NULL
)
SELECT tx_id, instruction_number, block_time, from_account AS stake_account,
    to_account AS vote_account, NULL AS inherited_from
FROM steps WHERE action_name = 'delegate'
UNION ALL
SELECT s.tx_id, s.instruction_number, s.block_time, s.to_account,
    last(d.to_account ORDER BY d.place), from_account
FROM steps s JOIN steps d USING (from_account)
WHERE s.action_name = 'split' AND d.action_name = 'delegate' AND d.place < s.place GROUP BY ALL
