-- uses: valid_events
WITH attested AS (
    SELECT *, p ->> 'uid' AS uid,
        TRY_CAST(TRY_CAST(p ->> 'request' AS JSON) ->> 'data' AS JSON) AS terms,
        TRY_CAST(regexp_extract(terms ->> 'expirationTime', '^[0-9]{1,38}$') AS UINTEGER) AS expiry
    FROM valid_events WHERE event_name = 'Attested'
),
revoked AS (
    SELECT blockchain, contract_address, p ->> 'uid' AS uid, min(block_time) AS revocation_time
    FROM valid_events WHERE event_name = 'Revoked' GROUP BY ALL
)
SELECT blockchain, tx_hash, evt_index, block_time, uid, p ->> 'schemaUid' AS schema_uid,
    p ->> 'attester' AS attester, p ->> 'recipient' AS recipient,
    CASE WHEN json_type(terms, 'revocable') = 'BOOLEAN' THEN (terms ->> 'revocable') = 'true' END
        AS is_revocable,
    CASE WHEN json_type(terms, 'data') = 'VARCHAR' THEN terms ->> 'data' END AS raw_data,
    make_timestamp(nullif(expiry, 0)::BIGINT * 1000000) AS expiration_time, revocation_time,
    if(revocation_time IS NULL, 'valid', 'revoked') AS attestation_state
FROM attested LEFT JOIN revoked USING (blockchain, contract_address, uid)
