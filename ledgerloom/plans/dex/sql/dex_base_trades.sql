-- uses: dex_pools
WITH swaps AS (
    SELECT DISTINCT s.*, project, pool_version, pool_address, tokens,
        [CASE WHEN regexp_full_match(x, '-?[0-9]{1,38}') THEN x::DECIMAL(38, 0) END
            FOR x IN if(pool_version = '2',
                [amount0_in, amount1_in, amount0_out, amount1_out], [amount0, amount1])] AS a
    FROM swap_events s
    JOIN dex_pools p ON p.blockchain = s.blockchain AND pool_address = contract_address
    WHERE pool_version IN ('2', '3')
),
sided AS (
    SELECT *, if(a[3] = 0, 2, 1) AS bought, if(a[1] = 0 OR a[4] = 0, 2, 1) AS sold,
        a[bought + 2] AS bought_raw, a[sold] AS sold_raw, pool_address AS maker
    FROM swaps WHERE pool_version = '2' AND list_count(a) = 4 AND list_min(a) >= 0
    UNION ALL
    SELECT *, if(a[1] < 0, 1, 2) AS bought, 3 - bought AS sold, abs(a[bought]), abs(a[sold]), NULL
    FROM swaps WHERE pool_version = '3' AND list_count(a) = 2
)
SELECT blockchain, tx_hash, evt_index, s.block_number, s.block_time, project, pool_version,
    pool_address, tokens[bought] AS token_bought_address, tokens[sold] AS token_sold_address,
    bought_raw AS token_bought_amount_raw, sold_raw AS token_sold_amount_raw, recipient AS taker,
    maker, from_address AS tx_from, to_address AS tx_to
FROM sided s JOIN chain_transactions USING (blockchain, tx_hash)
