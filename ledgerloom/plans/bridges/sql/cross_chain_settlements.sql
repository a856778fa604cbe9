-- uses: valid_events
WITH escrows AS (
    SELECT *, p ->> 'hashlock' AS hashlock, p ->> 'side' AS side,
        (p ->> 'amount')::DECIMAL(38, 0) AS amount,
        (row_number() OVER (PARTITION BY hashlock, side
            ORDER BY block_time, blockchain, block_number, evt_index, tx_hash))::INT AS fill_number
    FROM valid_events WHERE event_name = 'EscrowCreated'
)
SELECT s.blockchain, s.tx_hash, s.evt_index, hashlock, fill_number, s.amount AS src_amount_raw,
    d.blockchain AS dst_blockchain, d.tx_hash AS dst_tx_hash, d.amount AS dst_amount_raw,
    trunc(epoch(d.block_time - s.block_time))::BIGINT AS delay_seconds
FROM escrows s LEFT JOIN (FROM escrows WHERE side = 'dst') d USING (hashlock, fill_number)
WHERE s.side = 'src'
