-- uses: listing_events, coin_prices
SELECT blockchain, contract_address, token_id, block_time AS listed_time, tx_hash, ask AS price,
    ask * (SELECT arg_max(usd, price_minute) FROM coin_prices
        WHERE chain = blockchain AND price_minute <= '2024-03-03 12:00') AS price_usd
FROM listing_events WHERE block_time <= '2024-03-03 12:00'
QUALIFY ask > 0 AND row_number() OVER (PARTITION BY blockchain, contract_address, token_id
    ORDER BY block_number DESC, evt_index DESC, tx_hash DESC, event_name = 'Transfer' DESC) = 1
