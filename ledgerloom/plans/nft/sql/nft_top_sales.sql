-- uses: nft_trades, coin_currencies
SELECT blockchain, nft_contract_address,
    row_number() OVER (PARTITION BY blockchain, nft_contract_address
        ORDER BY price DESC, block_number, evt_index, tx_hash, line_index) AS sale_rank,
    token_id, seller, price, tx_hash, evt_index, line_index
FROM nft_trades SEMI JOIN coin_currencies USING (blockchain, currency_contract)
WHERE nft_contract_address IS NOT NULL AND nft_amount = 1 AND price IS NOT NULL
QUALIFY sale_rank <= 50
