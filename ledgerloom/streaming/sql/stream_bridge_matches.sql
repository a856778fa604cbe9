-- uses: valid_events
SELECT s.blockchain AS src_blockchain, s.tx_hash AS src_tx_hash, s.evt_index AS src_evt_index,
    d.blockchain AS dst_blockchain, d.tx_hash AS dst_tx_hash, d.evt_index AS dst_evt_index,
    s.p ->> 'transferId' AS transfer_id,
    trunc(epoch(d.block_time - s.block_time))::BIGINT AS delay_seconds,
    TRY_CAST(((s.p ->> 'amount')::BIGNUM - (d.p ->> 'amount')::BIGNUM)::VARCHAR AS DECIMAL(38, 0))
        AS fee_raw
FROM valid_events s JOIN valid_events d ON (s.p ->> 'transferId') = (d.p ->> 'transferId')
WHERE s.event_name = 'TransferSent' AND d.event_name = 'TransferBonded'
    AND s.blockchain <> d.blockchain AND abs(epoch(d.block_time - s.block_time)) <= 86400
