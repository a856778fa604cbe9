-- uses: valid_events, token_metadata
SELECT e.blockchain, tx_hash, evt_index, e.block_time, project,
    CASE event_name WHEN 'IncreasePosition' THEN 'open' WHEN 'DecreasePosition' THEN 'close'
        ELSE 'liquidate' END || if((p ->> 'isLong') = 'false', '-short', '-long') AS trade_type,
    coalesce(i.symbol, p ->> 'indexToken') AS virtual_asset,
    coalesce(c.symbol, p ->> 'collateralToken') AS underlying_asset,
    virtual_asset
        || if((p ->> 'indexToken') = (p ->> 'collateralToken'), '', '-' || underlying_asset)
        AS market,
    (p ->> 'size')::DOUBLE / 1e30 AS volume_usd, (p ->> 'collateral')::DOUBLE / 1e30 AS margin_usd,
    if(event_name = 'LiquidatePosition', 0, (p ->> 'fee')::DOUBLE / 1e30) AS fee_usd,
    volume_usd / nullif(margin_usd, 0) AS leverage, p ->> 'account' AS trader,
    from_address AS tx_from
FROM valid_events e JOIN chain_transactions USING (blockchain, tx_hash)
LEFT JOIN token_metadata i
    ON i.blockchain = e.blockchain AND i.contract_address = (p ->> 'indexToken')
LEFT JOIN token_metadata c
    ON c.blockchain = e.blockchain AND c.contract_address = (p ->> 'collateralToken')
WHERE event_name IN ('IncreasePosition', 'DecreasePosition', 'LiquidatePosition')
