-- uses: trade_sides, token_metadata
-- The exact figures of the block prices, and the sorted samples behind their medians.
WITH sampled AS (
    SELECT s.*, own.symbol
    FROM trade_sides s
    JOIN token_metadata own
        ON own.blockchain = s.blockchain AND own.contract_address = token_address
    JOIN token_metadata o ON o.blockchain = s.blockchain AND o.contract_address = other_token
    WHERE amount_usd > 0 AND amount > 0 AND o.is_trusted AND NOT own.is_trusted
        AND own.symbol IS NOT NULL
    QUALIFY sum(amount_usd) OVER (PARTITION BY s.blockchain, token_address) >= 10000
)
SELECT blockchain, token_address, block_number, symbol, sum(s.amount) AS amount,
    sum(s.amount_usd) AS amount_usd, list_sort(list(s.amount_usd / s.amount)) AS samples
FROM sampled s GROUP BY ALL
