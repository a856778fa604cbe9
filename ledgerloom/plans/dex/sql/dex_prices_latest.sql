-- uses: trade_sides
SELECT blockchain, token_address, block_time, tx_hash, amount_usd / amount AS price_usd
FROM trade_sides WHERE amount_usd > 0 AND amount > 0
QUALIFY row_number() OVER (PARTITION BY blockchain, token_address
    ORDER BY block_number DESC, evt_index DESC, tx_hash DESC, is_bought DESC) = 1
