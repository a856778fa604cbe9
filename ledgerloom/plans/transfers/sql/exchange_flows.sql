-- uses: token_transfers, address_registry
SELECT blockchain, tx_hash, evt_index, trace_index,
    if(address = from_address, 'Outflow', 'Inflow') AS flow_type, block_time,
    address AS exchange_address, owner_name AS exchange_name, label_name AS wallet_name,
    contract_address, symbol, if(address = from_address, -amount, amount) AS amount,
    if(address = from_address, -amount_usd, amount_usd) AS amount_usd
FROM token_transfers JOIN address_registry USING (blockchain)
WHERE category = 'exchange' AND address IN (from_address, to_address)
