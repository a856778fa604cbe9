WITH matched AS (
    SELECT e.listing_id, e.symbol, e.decimals, count(a.listing_id) AS matches,
        min(a.symbol) AS actual_symbol, min(a.decimals) AS actual_decimals
    FROM token_listings e LEFT JOIN token_listings a
        ON a.list_source = 'automated' AND a.blockchain = e.blockchain
        AND lower(trim(a.contract_address, ' ')) = lower(trim(e.contract_address, ' '))
    WHERE e.list_source = 'static' GROUP BY ALL
)
SELECT listing_id, 'matched_count' AS test_name, '1' AS expected_value,
    matches::VARCHAR AS actual_value, false AS case_only
FROM matched WHERE matches <> 1
UNION ALL
SELECT listing_id, 'symbol', symbol, actual_symbol, (lower(symbol) = lower(actual_symbol)) IS TRUE
FROM matched WHERE matches = 1 AND symbol IS DISTINCT FROM actual_symbol
UNION ALL
SELECT listing_id, 'decimals', decimals::VARCHAR, actual_decimals::VARCHAR, false
FROM matched WHERE matches = 1 AND decimals IS DISTINCT FROM actual_decimals
