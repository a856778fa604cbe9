-- uses: token_metadata
SELECT c.blockchain, pool_address, project, pool_version,
    coalesce(fee_ppm, CASE pool_version WHEN '2' THEN 3000 END) AS fee_ppm, amount_decimals,
    [token0, token1] AS tokens, [a.symbol, b.symbol] AS token_symbols, block_time AS created_time
FROM pool_creations c
LEFT JOIN token_metadata a ON a.blockchain = c.blockchain AND a.contract_address = token0
LEFT JOIN token_metadata b ON b.blockchain = c.blockchain AND b.contract_address = token1
QUALIFY row_number() OVER (
    PARTITION BY c.blockchain, pool_address ORDER BY block_number, evt_index, tx_hash) = 1
