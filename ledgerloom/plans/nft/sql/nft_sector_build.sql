-- uses: nft_transfers, nft_mints, nft_trades, nft_wash_trades
WITH parts AS (
    SELECT blockchain, contract_address AS nft_contract_address, block_time, 1 AS transfer
    FROM nft_transfers
    UNION ALL BY NAME
    SELECT blockchain, contract_address AS nft_contract_address, block_time, 1 AS mint, amount_usd
    FROM nft_mints
    UNION ALL BY NAME
    SELECT blockchain, nft_contract_address, block_time, 1 AS trade, t.buyer, price_usd, is_wash_trade
    FROM nft_trades t JOIN nft_wash_trades USING (blockchain, tx_hash, evt_index, line_index)
)
SELECT blockchain, nft_contract_address, date_trunc('month', block_time)::DATE AS block_month,
    count(transfer) AS transfers, count(mint) AS mints, count(trade) AS trades,
    count(*) FILTER (is_wash_trade) AS wash_trades, count(DISTINCT buyer) AS buyers,
    sum(amount_usd) AS mint_usd, sum(price_usd) AS volume_usd,
    sum(price_usd) FILTER (NOT is_wash_trade) AS clean_volume_usd
FROM parts GROUP BY ALL
