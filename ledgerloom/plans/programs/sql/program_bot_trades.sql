-- uses: program_swaps, address_registry, coin_prices
WITH wallets AS (FROM address_registry WHERE blockchain = 'larch' AND category = 'bot_fee_wallet'),
fees AS (
    SELECT tx_id, min(owner_name) AS bot_name, sum(post_balance::HUGEINT - pre_balance) / 1e9 AS fee
    FROM (SELECT tx_id, unnest(account_activity, max_depth := 2) FROM program_transactions)
    JOIN wallets USING (address)
    WHERE mint IS NULL AND post_balance > pre_balance GROUP BY ALL
)
SELECT tx_id, instruction_number, block_time, trader, bot_name, sold_mint, bought_mint, fee,
    fee * usd AS fee_usd,
    instruction_number = max(instruction_number) OVER (PARTITION BY tx_id) AS is_last_trade
FROM program_swaps JOIN fees USING (tx_id)
LEFT JOIN coin_prices ON chain = 'larch' AND price_minute = date_trunc('minute', block_time)
WHERE trader NOT IN (SELECT address FROM wallets)
