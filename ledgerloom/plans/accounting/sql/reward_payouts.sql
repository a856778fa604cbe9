-- uses: valid_events, asset_units, asset_prices
WITH payouts AS (
    SELECT *, p ->> 'token' AS token_address FROM valid_events JOIN (VALUES
        ('ReferralPaid', 'referral'), ('AirdropClaimed', 'airdrop'), ('ShareTraded', 'social')
    ) sectors(event_name, sector) USING (event_name)
)
SELECT blockchain, tx_hash, evt_index, block_time, sector, project, p ->> 'user' AS user_address,
    CASE WHEN sector = 'referral' THEN p ->> 'referrer' END AS referrer,
    CASE WHEN sector = 'referral' THEN referrer <> '0x' || repeat('0', 40)
        AND referrer <> user_address AND (p ->> 'amount')::DOUBLE > 0 END AS is_referral,
    token_address, (p ->> 'amount')::DOUBLE / pow(10, coalesce(decimals, 18)) AS amount,
    amount * usd AS amount_usd
FROM payouts LEFT JOIN asset_units USING (blockchain, token_address)
LEFT JOIN asset_prices ON chain = blockchain AND asset = token_address
    AND price_minute = date_trunc('minute', block_time)
