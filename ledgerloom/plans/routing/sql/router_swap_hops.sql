-- uses: valid_events, dex_base_trades
WITH swaps AS (
    SELECT blockchain, tx_hash, p, evt_index AS swap_evt_index, count(*) OVER tx AS swaps_in_tx,
        lag(evt_index) OVER (tx ORDER BY evt_index) AS previous_index
    FROM valid_events WHERE event_name = 'RouterSwap'
    WINDOW tx AS (PARTITION BY blockchain, tx_hash)
)
SELECT blockchain, tx_hash, evt_index, swap_evt_index, p ->> 'tokenIn' AS token_in,
    p ->> 'tokenOut' AS token_out, swaps_in_tx::INT AS swaps_in_tx,
    (count(*) OVER route)::INT AS hops,
    (row_number() OVER (route ORDER BY evt_index))::INT AS hop_number, pool_address,
    token_sold_address, token_bought_address
FROM dex_base_trades JOIN swaps USING (blockchain, tx_hash)
WHERE evt_index < swap_evt_index AND (previous_index IS NULL OR evt_index > previous_index)
WINDOW route AS (PARTITION BY blockchain, tx_hash, swap_evt_index)
