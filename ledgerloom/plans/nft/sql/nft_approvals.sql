-- uses: distinct_token_events
SELECT blockchain, tx_hash, evt_index, block_time, contract_address, token_standard,
    from_address AS owner_address, to_address AS operator_address,
    event_name = 'ApprovalForAll' AS approval_for_all,
    CASE WHEN event_name = 'Approval' THEN token_id END AS token_id,
    event_name = 'Approval' OR approved AS approved
FROM distinct_token_events
WHERE (token_standard, event_name)
    IN (('erc721', 'Approval'), ('erc721', 'ApprovalForAll'), ('erc1155', 'ApprovalForAll'))
