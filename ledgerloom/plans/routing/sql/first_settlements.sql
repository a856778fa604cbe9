-- uses: valid_events
SELECT blockchain, tx_hash, arg_min(p, evt_index) AS settlement
FROM valid_events WHERE event_name = 'Settlement' GROUP BY ALL
