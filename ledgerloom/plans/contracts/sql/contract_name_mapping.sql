-- uses: contract_creator_lineage, self_destructed_contracts, address_registry, dex_pools
WITH sources AS (
    SELECT c.blockchain, c.contract_address,
        coalesce(nullif(own.owner_name, ''), nullif(creator.owner_name, ''), nullif(project, ''),
            CASE WHEN d.category = 'deterministic_deployer' THEN 'Deterministic Deployer' END
        ) AS contract_project,
        coalesce(nullif(own.label_name, ''), nullif(token_name, '')) AS contract_name,
        symbol AS token_symbol, creator_address,
        coalesce(NOT is_recreated, false) AS is_self_destruct,
        'https://' || c.blockchain || '.example/address/' || c.contract_address AS explorer_url
    FROM contract_creator_lineage c
    LEFT JOIN token_metadata USING (blockchain, contract_address)
    LEFT JOIN self_destructed_contracts USING (blockchain, contract_address)
    LEFT JOIN dex_pools p ON p.blockchain = c.blockchain AND pool_address = c.contract_address
    LEFT JOIN address_registry own
        ON own.blockchain = c.blockchain AND own.address = c.contract_address
    LEFT JOIN address_registry creator
        ON creator.blockchain = c.blockchain AND creator.address = creator_address
    LEFT JOIN address_registry d ON d.blockchain = c.blockchain AND d.address = deployer
)
SELECT * REPLACE (array_to_string(
    [upper(replace(w[1], 'ß', 'ss')) || lower(w[2:])
        FOR w IN string_split(replace(contract_project, '_', ' '), ' ')],
    ' ') AS contract_project)
FROM sources
