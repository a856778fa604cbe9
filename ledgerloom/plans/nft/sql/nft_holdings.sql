-- uses: nft_transfers
WITH entries AS (
    SELECT *, unnest([to_address, from_address]) AS wallet_address,
        unnest([amount::VARCHAR, (-amount)::VARCHAR])::BIGNUM AS gain
    FROM nft_transfers WHERE token_id IS NOT NULL AND amount IS NOT NULL
),
days AS (
    SELECT blockchain, wallet_address, contract_address, token_id, block_time::DATE AS block_date,
        sum(gain) AS change
    FROM entries WHERE wallet_address <> '0x' || repeat('0', 40) GROUP BY ALL
)
SELECT blockchain, wallet_address, contract_address, token_id, d.block_date,
    TRY_CAST(d.change::VARCHAR AS DECIMAL(38, 0)) AS net_change,
    TRY_CAST((sum(o.change) FILTER (o.block_date <= d.block_date))::VARCHAR AS DECIMAL(38, 0))
        AS amount_held,
    count(*) FILTER (o.block_date >= d.block_date) AS recency_index,
    coalesce(recency_index = 1 AND amount_held > 0, false) AS is_current_owner
FROM days d JOIN days o USING (blockchain, wallet_address, contract_address, token_id)
GROUP BY 1, 2, 3, 4, 5, 6
