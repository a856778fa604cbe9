-- uses: valid_events
WITH standing AS (
    SELECT *, (block_number, evt_index, tx_hash) AS place, p ->> 'address' AS address
    FROM valid_events WHERE event_name = 'AddressChanged'
    QUALIFY place = max(place) OVER (PARTITION BY blockchain, p ->> 'node')
)
SELECT blockchain, address, p ->> 'name' AS domain_name, p ->> 'node' AS node, block_time, tx_hash,
    count(*) OVER holder AS names
FROM standing WHERE address <> '0x' || repeat('0', 40)
WINDOW holder AS (PARTITION BY blockchain, address)
QUALIFY place = max(place) OVER holder
