-- uses: nft_trades, nft_wash_trades, nft_mints
WITH actions AS (
    SELECT blockchain, unnest([t.buyer, t.seller]) AS wallet_address,
        unnest([false, true]) AS is_sell, nft_contract_address, token_id, block_number, evt_index,
        tx_hash, price, currency_contract
    FROM nft_trades t JOIN nft_wash_trades USING (blockchain, tx_hash, evt_index, line_index)
    WHERE NOT is_wash_trade AND nft_amount = 1
    UNION ALL
    SELECT blockchain, buyer, false, contract_address, token_id, block_number, evt_index, tx_hash,
        amount_original, currency_contract
    FROM nft_mints WHERE amount = 1
)
FROM actions WHERE currency_contract = '0x' || repeat('0', 40) AND COLUMNS(*) IS NOT NULL
