-- uses: nft_base_trades, address_registry, token_metadata, asset_prices
WITH aggregators AS (SELECT * FROM address_registry WHERE category = 'nft_aggregator'),
sales AS (
    SELECT s.*, from_address,
        (SELECT a FROM aggregators a
            WHERE a.blockchain = s.blockchain AND address IN (buyer, seller, to_address)
            ORDER BY list_position([buyer, seller, to_address], address) LIMIT 1) AS party,
        (SELECT a FROM aggregators a
            WHERE a.blockchain = s.blockchain AND suffix(lower(hex(call_data)), data_marker)
            ORDER BY length(data_marker) DESC, address LIMIT 1) AS marked
    FROM nft_base_trades s JOIN chain_transactions USING (blockchain, tx_hash)
)
SELECT s.blockchain, tx_hash, evt_index, line_index, block_number, block_time,
    nft_contract_address, n.token_name AS collection_name, token_id, s.token_standard, nft_amount,
    if(buyer = party.address, from_address, buyer) AS buyer,
    if(seller = party.address, from_address, seller) AS seller, currency_contract,
    price_raw / pow(10, coalesce(c.decimals, 18)) AS price, price * usd AS price_usd,
    if(price_raw > 0, 1e2 * platform_fee_raw / price_raw, 0) AS platform_fee_percentage,
    if(price_raw > 0, 1e2 * royalty_fee_raw / price_raw, 0) AS royalty_fee_percentage,
    party.address AS aggregator_address, coalesce(marked, party).owner_name AS aggregator_name
FROM sales s
LEFT JOIN token_metadata n
    ON n.blockchain = s.blockchain AND n.contract_address = nft_contract_address
LEFT JOIN token_metadata c ON c.blockchain = s.blockchain AND c.contract_address = currency_contract
LEFT JOIN asset_prices ON chain = s.blockchain AND asset = currency_contract
    AND price_minute = date_trunc('minute', block_time)
