-- uses: valid_events
SELECT blockchain, p ->> 'node' AS node, p ->> 'name' AS domain_name, p ->> 'address' AS address,
    block_time, tx_hash, count(*) OVER records AS changes
FROM valid_events WHERE event_name = 'AddressChanged'
WINDOW records AS (PARTITION BY blockchain, p ->> 'node')
QUALIFY row_number() OVER (records ORDER BY block_number DESC, evt_index DESC, tx_hash DESC) = 1
