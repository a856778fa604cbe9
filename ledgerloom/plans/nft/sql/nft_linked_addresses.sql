-- uses: nft_trades
SELECT blockchain, least(buyer, seller) AS master_address,
    greatest(buyer, seller) AS alternative_address, max(block_time) AS last_trade
FROM nft_trades WHERE buyer IS NOT NULL AND seller IS NOT NULL GROUP BY ALL
