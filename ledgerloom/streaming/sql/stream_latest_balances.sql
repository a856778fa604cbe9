SELECT DISTINCT blockchain, wallet_address, token_standard, token_address, token_id, block_number,
    block_time,
    CASE WHEN regexp_full_match(balance_raw, '-?[0-9]{1,38}')
        THEN balance_raw::DECIMAL(38, 0) END AS balance_raw
FROM balance_readings
QUALIFY block_number = max(block_number) OVER (
    PARTITION BY blockchain, wallet_address, token_standard, token_address, token_id)
