-- uses: nft_order_lines, address_registry
WITH orders AS (
    SELECT blockchain, tx_hash, evt_index, token_standard <> 'erc20' AS is_buy,
        if(is_buy, recipient, offerer) AS buyer, if(is_buy, offerer, recipient) AS seller
    FROM nft_order_lines
    WHERE side = 'offer' AND line_index = 1 AND token_standard IN ('erc20', 'erc721', 'erc1155')
),
money AS (
    SELECT l.*, side = if(is_buy, 'consideration', 'offer') AS is_price,
        r.address IS NOT NULL AS is_fee, coalesce(amount_raw, 0)::HUGEINT AS paid,
        is_buy AND line_index = min(line_index) OVER (
            PARTITION BY l.blockchain, tx_hash, evt_index, side) AS is_proceeds
    FROM nft_order_lines l JOIN orders USING (blockchain, tx_hash, evt_index)
    LEFT JOIN address_registry r
        ON r.blockchain = l.blockchain AND r.address = recipient AND category = 'fee_wallet'
    WHERE token_standard IN ('native', 'erc20')
),
sums AS (
    SELECT blockchain, tx_hash, evt_index,
        first(token_address ORDER BY line_index) FILTER (is_price) AS currency_contract,
        sum(paid) FILTER (is_price) AS price,
        sum(if(side = 'consideration' AND is_fee, paid, 0)) AS platform_fee,
        sum(if(side = 'consideration' AND NOT is_fee AND NOT is_proceeds, paid, 0)) AS royalty
    FROM money GROUP BY ALL HAVING bool_or(is_price)
)
SELECT blockchain, tx_hash, evt_index, line_index,
    concat_ws('-', tx_hash, evt_index, line_index) AS trade_id, block_number, block_time,
    if(is_buy, 'Buy', 'Sell') AS trade_category, buyer, seller,
    token_address AS nft_contract_address, identifier AS token_id, token_standard,
    amount_raw AS nft_amount, currency_contract,
    TRY_CAST(price // count(*) OVER items AS DECIMAL(38, 0)) AS price_raw,
    TRY_CAST(platform_fee // count(*) OVER items AS DECIMAL(38, 0)) AS platform_fee_raw,
    TRY_CAST(royalty // count(*) OVER items AS DECIMAL(38, 0)) AS royalty_fee_raw
FROM nft_order_lines JOIN orders USING (blockchain, tx_hash, evt_index)
JOIN sums USING (blockchain, tx_hash, evt_index)
WHERE token_standard IN ('erc721', 'erc1155') AND side = if(is_buy, 'offer', 'consideration')
WINDOW items AS (PARTITION BY blockchain, tx_hash, evt_index)
