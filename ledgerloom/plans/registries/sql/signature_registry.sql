WITH seen AS (
    SELECT '0x' || lower(hex(call_data))[1:8] AS selector, method_signature,
        split_part(method_signature, '(', 1) AS function_name, max(block_time) AS last_seen,
        list_sort(list(DISTINCT blockchain)) AS blockchains
    FROM chain_traces WHERE method_signature IS NOT NULL AND octet_length(call_data) >= 4
    GROUP BY ALL
)
SELECT *,
    regexp_matches(replace(lower(function_name), '_', ''),
        'swap|settle|change|exact|batch|trade|sell|buy|fill|route|zap|symbiosis|aggregate'
        || '|multicall|execute|wrap|transform')
    AND NOT regexp_matches(replace(lower(function_name), '_', ''),
        'add|remove|mint|increase|decrease|cancel|destroy|claim|rescue|withdraw|simulate|join'
        || '|exit|interaction|721|1155|nft|create') AS is_swap_like
FROM seen
