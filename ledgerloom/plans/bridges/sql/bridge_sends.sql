-- uses: valid_events, distinct_token_events, asset_units, asset_prices
WITH messages AS (
    SELECT *, sum((p ->> 'fee')::BIGNUM) OVER tx AS fees,
        evt_index = min(evt_index) OVER tx AS is_first
    FROM valid_events WHERE event_name = 'MessageSent'
    WINDOW tx AS (PARTITION BY blockchain, tx_hash)
),
last_tokens AS (
    SELECT blockchain, tx_hash, contract_address AS last_token, amount AS last_amount
    FROM distinct_token_events WHERE token_standard = 'erc20' AND event_name = 'Transfer'
    QUALIFY evt_index = max(evt_index) OVER (PARTITION BY blockchain, tx_hash)
),
carried AS (
    SELECT m.*, from_address, value_raw::VARCHAR::BIGNUM - fees AS excess,
        is_first AND excess::DOUBLE > 0 AND fees::DOUBLE > 0 AS in_coin,
        is_first AND excess::DOUBLE = 0 AS in_token,
        CASE WHEN in_coin THEN '0x' || repeat('0', 40) WHEN in_token THEN last_token END
            AS token_address,
        CASE WHEN in_coin THEN excess::VARCHAR::DECIMAL(38, 0) WHEN in_token THEN last_amount END
            AS amount_raw
    FROM messages m JOIN chain_transactions USING (blockchain, tx_hash)
    LEFT JOIN last_tokens USING (blockchain, tx_hash)
)
SELECT blockchain, tx_hash, evt_index, block_time, from_address AS sender,
    p ->> 'toChain' AS destination_chain, (p ->> 'fee')::DECIMAL(38, 0) AS fee_raw,
    token_address AS currency_contract, amount_raw,
    amount_raw / pow(10, decimals) * usd AS amount_usd
FROM carried LEFT JOIN asset_units USING (blockchain, token_address)
LEFT JOIN asset_prices ON chain = blockchain AND asset = token_address
    AND price_minute = date_trunc('minute', block_time)
