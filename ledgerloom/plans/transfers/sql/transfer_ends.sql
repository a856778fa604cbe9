-- uses: token_transfers
SELECT t.*, coalesce(contract_address, '0x' || repeat('0', 40)) AS token_address, direction,
    if(direction = 1, to_address, from_address) AS address,
    if(direction = 1, from_address, to_address) AS other_address
FROM token_transfers t, (VALUES (1), (-1)) ends(direction)
