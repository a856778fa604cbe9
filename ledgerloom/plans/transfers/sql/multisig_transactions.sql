-- uses: valid_events
SELECT blockchain, tx_hash, trace_index, c.block_time, c.from_address AS wallet_address,
    c.to_address AS implementation, '0x' || lower(hex(c.call_data))[1:8] AS selector,
    string_split(method_signature, '(')[1] AS method_name, c.success,
    t.from_address AS executed_by, gas_price / 1e18 * gas_used AS tx_fee
FROM chain_traces c JOIN chain_transactions t USING (blockchain, tx_hash)
WHERE call_type = 'delegatecall' AND selector = '0xbb934a23' AND (blockchain, c.from_address) IN (
    SELECT (blockchain, p ->> 'wallet') FROM valid_events WHERE event_name = 'WalletCreated')
