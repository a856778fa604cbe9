-- uses: program_instructions
WITH steps AS (SELECT *, coalesce(inner_index, 0) AS place FROM program_instructions)
SELECT tx_id, w.instruction_number, w.block_time, w.signer AS trader, w.to_account AS pool_id,
    if(w.inner_index IS NULL, 'direct', (
        SELECT program_id FROM steps o
        WHERE o.tx_id = w.tx_id AND o.outer_index = w.outer_index AND o.inner_index IS NULL
        ORDER BY instruction_number LIMIT 1)) AS trade_source,
    s.mint AS sold_mint, s.amount AS sold_amount, b.mint AS bought_mint, b.amount AS bought_amount
FROM steps w JOIN steps s USING (tx_id, outer_index) JOIN steps b USING (tx_id, outer_index)
WHERE w.action_name = 'swap' AND s.action_name = 'transfer' AND b.action_name = 'transfer'
    AND s.place - w.place IN (1, 2) AND b.place - w.place IN (2, 3) AND b.place > s.place
    AND b.mint <> s.mint
QUALIFY row_number() OVER (PARTITION BY tx_id, w.instruction_number
    ORDER BY s.instruction_number, b.instruction_number) = 1
