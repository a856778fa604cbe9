-- uses: dex_trades
WITH attacks AS (
    SELECT blockchain, f.tx_hash AS front_tx, f.evt_index AS front, b.tx_hash AS back_tx,
        b.evt_index AS back
    FROM dex_trades f JOIN dex_trades b USING (blockchain, block_number, pool_address)
    JOIN dex_trades v USING (blockchain, block_number, pool_address)
    WHERE f.tx_from = b.tx_from AND f.tx_hash <> b.tx_hash AND b.evt_index > f.evt_index + 1
        AND b.token_sold_address = f.token_bought_address
        AND b.token_bought_address = f.token_sold_address
        AND v.tx_from <> f.tx_from AND v.evt_index BETWEEN f.evt_index AND b.evt_index
        AND v.token_bought_address = f.token_bought_address
        AND v.token_sold_address = f.token_sold_address
),
roles AS (
    SELECT blockchain, front_tx AS tx_hash, front AS evt_index, true AS in_front FROM attacks
    UNION SELECT blockchain, back_tx, back, false FROM attacks
)
SELECT blockchain, tx_hash, evt_index, block_number, pool_address, tx_from, token_bought_address,
    token_sold_address, amount_usd, bool_or(in_front) AS is_front, bool_or(NOT in_front) AS is_back
FROM dex_trades JOIN roles USING (blockchain, tx_hash, evt_index) GROUP BY ALL
