-- uses: nft_wallet_actions
WITH costed AS (
    SELECT *, CASE WHEN is_sell AND NOT lag(is_sell) OVER w THEN lag(price) OVER w END AS cost
    FROM nft_wallet_actions
    WINDOW w AS (PARTITION BY blockchain, wallet_address, nft_contract_address, token_id
        ORDER BY block_number, evt_index, tx_hash, price, is_sell)
)
SELECT blockchain, wallet_address, count(*) FILTER (NOT is_sell) AS buys,
    count(*) FILTER (is_sell) AS sells, count(cost) AS flips,
    coalesce(sum(price) FILTER (NOT is_sell), 0) AS spent,
    coalesce(sum(price) FILTER (is_sell), 0) AS received,
    coalesce(sum(price - cost), 0) AS realized_profit,
    sum(price - cost) / nullif(sum(cost), 0) AS realized_roi
FROM costed GROUP BY ALL
