-- uses: nft_transfers, native_payments, distinct_token_events, asset_units, asset_prices
WITH totals AS (
    SELECT blockchain, tx_hash, sum(amount::VARCHAR::BIGNUM)::DOUBLE AS items
    FROM nft_transfers GROUP BY ALL
),
payments AS (
    SELECT blockchain, tx_hash, from_address AS to_address, 1 AS preference,
        '0x' || repeat('0', 40) AS token_address, sum(value_raw::VARCHAR::BIGNUM)::DOUBLE AS paid
    FROM native_payments GROUP BY ALL
    UNION ALL
    SELECT blockchain, tx_hash, from_address, 2, contract_address,
        sum(amount::VARCHAR::BIGNUM)::DOUBLE
    FROM distinct_token_events
    WHERE token_standard = 'erc20' AND event_name = 'Transfer' AND amount IS NOT NULL
    GROUP BY blockchain, tx_hash, from_address, contract_address
)
SELECT blockchain, tx_hash, evt_index, token_id, amount, block_number, block_time,
    contract_address, to_address AS buyer,
    if(amount = 1, 'Single Item Mint', 'Bundle Mint') AS trade_type,
    token_address AS currency_contract,
    CASE WHEN items > 0 THEN amount / items * paid / pow(10, decimals) END AS amount_original,
    amount_original * usd AS amount_usd
FROM nft_transfers JOIN totals USING (blockchain, tx_hash)
LEFT JOIN payments USING (blockchain, tx_hash, to_address)
LEFT JOIN asset_units USING (blockchain, token_address)
LEFT JOIN asset_prices ON chain = blockchain AND asset = token_address
    AND price_minute = date_trunc('minute', block_time)
WHERE from_address = '0x' || repeat('0', 40)
QUALIFY row_number() OVER (PARTITION BY blockchain, tx_hash, evt_index, token_id, amount
    ORDER BY preference, paid / pow(10, decimals) * usd DESC NULLS LAST, token_address) = 1
