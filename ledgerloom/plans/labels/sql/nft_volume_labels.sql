-- uses: nft_trades
WITH parties AS (
    SELECT blockchain, unnest(list_distinct([buyer, seller])) AS address, price_usd
    FROM nft_trades WHERE price_usd IS NOT NULL
),
ranked AS (
    SELECT blockchain, address, round(sum(price_usd), 2) AS volume_usd,
        row_number() OVER (ORDER BY volume_usd DESC, blockchain, address) AS volume_rank,
        count(*) OVER () AS n
    FROM parties GROUP BY blockchain, address
)
SELECT * EXCLUDE (n),
    CASE WHEN 100 * volume_rank <= n THEN 'Top 1%' WHEN 20 * volume_rank <= n THEN 'Top 5%'
        ELSE 'Top 10%' END AS label_name
FROM ranked WHERE 10 * volume_rank <= n
