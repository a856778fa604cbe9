-- uses: program_swaps
WITH placed AS (
    SELECT s.*, block_slot, (tx_index, tx_id, instruction_number) AS place
    FROM program_swaps s JOIN program_transactions USING (tx_id)
),
attacks AS (
    SELECT f.place AS front, b.place AS back, v.place AS victim
    FROM placed f JOIN placed b USING (block_slot, pool_id, trader)
    JOIN placed v USING (block_slot, pool_id)
    WHERE f.tx_id <> b.tx_id AND b.sold_mint = f.bought_mint AND b.bought_mint = f.sold_mint
        AND v.trader <> f.trader AND v.sold_mint = f.sold_mint AND v.bought_mint = f.bought_mint
        AND f.place < v.place AND v.place < b.place
)
SELECT tx_id, instruction_number, block_slot, block_time, trader, pool_id, sold_mint, sold_amount,
    bought_mint, bought_amount, bool_or(place = front) AS is_front, bool_or(place = back) AS is_back,
    bool_or(place = victim) AS is_victim
FROM placed JOIN attacks ON place IN (front, back, victim) GROUP BY ALL
