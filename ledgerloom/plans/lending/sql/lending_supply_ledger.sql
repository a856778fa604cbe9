-- uses: valid_events, distinct_token_events, asset_units, asset_prices
WITH moves AS (
    SELECT e.*, (p ->> 'amount')::DECIMAL(38, 0) AS moved, t.amount AS shares,
        p ->> 'reserve' AS token_address, e.event_name = 'Supply' AS is_supply,
        CASE WHEN shares IS NULL THEN 1 WHEN moved::HUGEINT < shares::HUGEINT + 10 THEN 2 ELSE 3 END
            AS outcome,
        CASE WHEN shares IS NULL THEN 0 WHEN is_supply THEN shares ELSE -least(moved, shares) END
            AS supply_change_raw
    FROM valid_events e LEFT JOIN distinct_token_events t
        ON t.blockchain = e.blockchain AND t.tx_hash = e.tx_hash AND t.evt_index = e.evt_index + 1
        AND t.contract_address = e.contract_address
        AND t.token_standard = 'erc20' AND t.event_name = 'Transfer'
    WHERE e.event_name IN ('Supply', 'Withdraw')
)
SELECT blockchain, tx_hash, evt_index, block_time,
    if(is_supply, ['repay', 'supply', 'repay + supply'],
        ['borrow', 'withdraw', 'borrow + withdraw'])
        [outcome] AS action_name,
    p ->> 'user' AS depositor, token_address, supply_change_raw,
    TRY_CAST((supply_change_raw::VARCHAR::BIGNUM + if(is_supply, -moved, moved)::VARCHAR::BIGNUM)
        ::VARCHAR AS DECIMAL(38, 0)) AS debt_change_raw,
    supply_change_raw / pow(10, coalesce(decimals, 18)) * usd AS supply_change_usd
FROM moves LEFT JOIN asset_units USING (blockchain, token_address)
LEFT JOIN asset_prices ON chain = blockchain AND asset = token_address
    AND price_minute = date_trunc('minute', block_time)
