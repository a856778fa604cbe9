-- uses: gas_fees, address_registry
WITH contracts AS (
    SELECT blockchain, address AS to_address, category, owner_name AS rollup_name
    FROM address_registry
    WHERE category IN ('rollup_inbox', 'rollup_verifier') AND owner_name IS NOT NULL
),
entries AS (
    SELECT rollup_name, f.*, category AS role,
        list_sum([if(b = '00', 4, 16) FOR b IN regexp_extract_all(hex(call_data), '..')]) AS gas
    FROM gas_fees f JOIN contracts USING (blockchain, to_address)
    JOIN chain_transactions USING (blockchain, tx_hash)
    UNION ALL
    SELECT blockchain, *, 'revenue', 0 FROM gas_fees
    WHERE blockchain IN (SELECT rollup_name FROM contracts)
)
SELECT rollup_name, block_time::DATE AS block_date,
    sum(if(role = 'rollup_inbox', tx_fee - e.blob_fee, 0)) AS data_fee,
    sum(if(role = 'rollup_verifier', tx_fee - e.blob_fee, 0)) AS verification_fee,
    sum(if(role = 'revenue', 0, e.blob_fee)) AS blob_fee,
    coalesce(sum(gas) FILTER (role = 'rollup_inbox'), 0)::BIGINT AS calldata_gas,
    sum(if(role = 'revenue', tx_fee, 0)) AS revenue,
    coalesce(sum(tx_fee_usd) FILTER (role <> 'revenue'), 0) AS cost_usd,
    coalesce(sum(tx_fee_usd) FILTER (role = 'revenue'), 0) AS revenue_usd,
    revenue_usd - cost_usd AS profit_usd
FROM entries e GROUP BY rollup_name, block_date
