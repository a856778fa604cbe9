-- uses: valid_events, nft_transfers
-- What decides whether an item is on sale, with the price of each public listing.
SELECT blockchain, contract_address, p ->> 'tokenId' AS token_id, block_number, evt_index, tx_hash,
    block_time, event_name,
    CASE WHEN event_name = 'Listed' AND (p ->> 'onlyTo') = '0x' || repeat('0', 40)
        THEN (p ->> 'price')::DOUBLE / 1e18 END AS ask
FROM valid_events WHERE event_name IN ('Listed', 'Delisted')
UNION ALL
SELECT blockchain, contract_address, token_id, block_number, evt_index, tx_hash, block_time,
    'Transfer', NULL
FROM nft_transfers
