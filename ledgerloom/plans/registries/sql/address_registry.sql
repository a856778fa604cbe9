WITH entries AS (
    SELECT * REPLACE (
        if(trim(address, ' ') ILIKE '0x%', lower(trim(address, ' ')), trim(address, ' ')) AS address
    ) FROM known_addresses
),
newest AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY blockchain, address ORDER BY added_on DESC, entry_id DESC) = 1
)
SELECT blockchain, address, category, owner_name, label_name, data_marker, added_on,
    EXISTS (
        SELECT 1 FROM newest b
        WHERE a.blockchain = b.blockchain AND a.address <> b.address
            AND (suffix(a.data_marker, b.data_marker) OR suffix(b.data_marker, a.data_marker))
    ) AS marker_collides
FROM newest a
