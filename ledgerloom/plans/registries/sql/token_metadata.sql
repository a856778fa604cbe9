WITH listings AS (
    SELECT * REPLACE (lower(trim(contract_address, ' ')) AS contract_address) FROM token_listings
)
SELECT blockchain, contract_address, token_standard, symbol, decimals, token_name, list_source,
    bool_or(list_source = 'trusted') OVER token AS is_trusted
FROM listings
WINDOW token AS (PARTITION BY blockchain, contract_address)
QUALIFY row_number() OVER (token ORDER BY
    list_source = 'automated' DESC, list_source = 'static' DESC, created_at DESC, listing_id DESC
) = 1
