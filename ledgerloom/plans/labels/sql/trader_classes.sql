-- uses: dex_trades, address_registry
WITH active AS (
    SELECT tx_from, sum(amount_usd) AS basis FROM dex_trades WHERE block_time > '2024-02-02 12:00'
    GROUP BY ALL HAVING basis > 10000
),
earlier AS (
    SELECT tx_from, sum(amount_usd) AS basis FROM dex_trades ANTI JOIN active USING (tx_from)
    WHERE block_time <= '2024-02-02 12:00' GROUP BY tx_from, block_month HAVING basis > 10000
),
traders AS (
    SELECT *, '' AS prefix FROM active
    UNION ALL SELECT tx_from, max(basis), 'Former ' FROM earlier GROUP BY tx_from
),
months AS (
    SELECT from_address, count(*) AS sent FROM chain_transactions
    SEMI JOIN (FROM chain_transactions WHERE block_time > '2024-02-02 12:00')
        USING (blockchain, from_address)
    GROUP BY blockchain, from_address, date_trunc('month', block_time)
)
SELECT tx_from AS address,
    prefix || if(basis < 1e5, 'Turtle', if(basis < 5e5, 'Shark', 'Whale')) || ' trader'
        AS label_name,
    basis AS label_basis
FROM traders
UNION ALL
SELECT from_address, 'Likely Bot', max(sent) FROM months
WHERE sent > 1000 AND from_address NOT IN (
    SELECT miner FROM chain_blocks
    UNION SELECT address FROM address_registry WHERE category = 'exchange')
GROUP BY from_address
