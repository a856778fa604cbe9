-- uses: auction_fills, first_settlements, coin_prices
WITH batches AS (
    SELECT blockchain, tx_hash, count(*) AS num_trades, sum(usd_value) AS batch_value_usd
    FROM auction_fills GROUP BY ALL
),
interactions AS (
    SELECT blockchain, tx_hash, p ->> 'selector' AS selector
    FROM valid_events WHERE event_name = 'Interaction'
)
SELECT blockchain, tx_hash, settlement ->> 'solver' AS solver, num_trades, batch_value_usd,
    count(*) FILTER (selector = '0x2e1a7d4d') AS unwraps,
    count(*) FILTER (selector = '0x095ea7b3') AS token_approvals,
    count(*) FILTER (selector NOT IN ('0x2e1a7d4d', '0x095ea7b3')) AS dex_swaps,
    gas_price / 1e18 * gas_used * usd AS tx_cost_usd,
    octet_length(call_data)::INT AS call_data_bytes
FROM batches JOIN first_settlements USING (blockchain, tx_hash)
JOIN chain_transactions USING (blockchain, tx_hash)
LEFT JOIN interactions USING (blockchain, tx_hash)
LEFT JOIN coin_prices ON chain = blockchain AND price_minute = date_trunc('minute', block_time)
GROUP BY ALL
