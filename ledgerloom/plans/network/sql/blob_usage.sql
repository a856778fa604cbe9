WITH listed AS (
    SELECT *, unnest(blob_hashes) AS versioned_hash, generate_subscripts(blob_hashes, 1) AS place
    FROM chain_transactions
),
entries AS (
    SELECT blockchain, block_number,
        (row_number() OVER (
            PARTITION BY blockchain, block_number ORDER BY tx_index, tx_hash, place) - 1
        )::INT AS blob_index,
        tx_hash, from_address AS submitter, versioned_hash
    FROM listed
),
held AS (
    SELECT blockchain, block_number, unnest(blobs) AS b, generate_subscripts(blobs, 1) AS place
    FROM chain_blocks
)
SELECT e.*, octet_length(b.body)::INT AS blob_bytes,
    (length(regexp_replace(hex(b.body), '^(00)+|(00)+$', '', 'g')) // 2)::INT AS used_bytes
FROM entries e JOIN held USING (blockchain, block_number)
WHERE b.blob_index = e.blob_index AND versioned_hash = '0x01' || right(sha256(b.commitment), 62)
QUALIFY row_number() OVER (PARTITION BY blockchain, block_number, e.blob_index ORDER BY place) = 1
