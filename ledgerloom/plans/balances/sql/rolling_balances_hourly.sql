-- uses: distinct_token_events, token_metadata
WITH entries AS (
    SELECT blockchain, unnest([to_address, from_address]) AS wallet_address, contract_address,
        date_trunc('hour', block_time) AS block_hour, unnest([amount, -amount]) AS gain
    FROM distinct_token_events
    WHERE token_standard = 'erc20' AND event_name IN ('Transfer', 'Deposit', 'Withdrawal')
        AND amount IS NOT NULL
),
hours AS (
    SELECT * EXCLUDE (gain), sum(gain::VARCHAR::BIGNUM) AS change
    FROM entries WHERE wallet_address <> '0x' || repeat('0', 40) GROUP BY ALL
)
SELECT blockchain, wallet_address, contract_address AS token_address, block_hour,
    TRY_CAST(change::VARCHAR AS DECIMAL(38, 0)) AS change_raw,
    TRY_CAST((sum(change) OVER (account ORDER BY block_hour))::VARCHAR AS DECIMAL(38, 0))
        AS balance_raw,
    balance_raw / pow(10, decimals) AS balance,
    (row_number() OVER (account ORDER BY block_hour DESC))::INT AS recency_index
FROM hours LEFT JOIN token_metadata USING (blockchain, contract_address)
WINDOW account AS (PARTITION BY blockchain, wallet_address, contract_address)
