-- uses: address_registry
WITH calls AS (
    SELECT *, lower(hex(call_data)) AS h, h LIKE 'a9059cbb%' AND length(h) = 136 AS is_push,
        h LIKE '23b872dd%' AND length(h) = 200 AS is_pull
    FROM chain_traces WHERE success AND call_type = 'call'
),
routers AS (
    SELECT c.* FROM calls c
    JOIN address_registry r ON r.blockchain = c.blockchain AND address = to_address
    WHERE category = 'dex_router'
)
SELECT blockchain, tx_hash, t.trace_index, r.to_address AS router_address,
    r.trace_index AS router_trace_index,
    if(t.is_push OR t.is_pull, t.to_address, '0x' || repeat('0', 40)) AS token_address,
    if(t.is_pull, '0x' || t.h[33:72], t.from_address) AS transfer_from,
    if(t.is_push OR t.is_pull, '0x' || t.h[-104:-65], t.to_address) AS transfer_to,
    CASE WHEN (t.is_push OR t.is_pull) IS NOT TRUE THEN t.value_raw
        WHEN right(t.h, 64) <= lpad(lower(hex(repeat('9', 38)::HUGEINT)), 64, '0')
        THEN (('0x' || t.h[-32:-17])::UBIGINT * (1::HUGEINT << 64) + ('0x' || t.h[-16:])::UBIGINT)
            ::DECIMAL(38, 0) END AS amount_raw
FROM calls t JOIN routers r USING (blockchain, tx_hash)
WHERE (t.is_push OR t.is_pull OR t.value_raw > 0)
    AND t.trace_address[1:len(r.trace_address)] = r.trace_address
QUALIFY row_number() OVER (PARTITION BY blockchain, tx_hash, t.trace_index
    ORDER BY len(r.trace_address) DESC, r.trace_index) = 1
