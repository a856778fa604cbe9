-- uses: token_metadata
WITH closing AS (
    SELECT DISTINCT blockchain, wallet_address, token_standard, token_address, token_id,
        block_time::DATE AS block_date, block_number,
        CASE WHEN regexp_full_match(balance_raw, '-?[0-9]{1,38}')
            THEN balance_raw::DECIMAL(38, 0) END AS balance_raw
    FROM balance_readings
    QUALIFY block_number = max(block_number) OVER (PARTITION BY
        blockchain, wallet_address, token_standard, token_address, token_id, block_time::DATE)
)
SELECT c.*,
    CASE c.token_standard WHEN 'native' THEN balance_raw / 1e18
        WHEN 'erc20' THEN balance_raw / pow(10, decimals) ELSE balance_raw::DOUBLE END AS balance,
    CASE WHEN c.token_standard = 'erc20' THEN symbol END AS token_symbol,
    CASE WHEN c.token_standard IN ('erc721', 'erc1155') THEN token_name END AS collection_name
FROM closing c
LEFT JOIN token_metadata m ON m.blockchain = c.blockchain AND contract_address = token_address
