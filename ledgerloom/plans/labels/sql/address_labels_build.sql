-- uses: address_registry, trader_behaviour_labels, smart_trader_labels, nft_volume_labels, lending_flash_loans, staking_deposits, name_records_latest
WITH creations AS (FROM chain_traces WHERE success AND trace_type = 'create'),
labels(blockchain, address, model_name, label_name, category, label_type) AS (
    SELECT blockchain, address, 'exchanges', label_name, 'institution', 'identifier'
    FROM address_registry WHERE category = 'exchange'
    UNION SELECT blockchain, address, 'trader_frequencies', frequency_label, 'dex', 'usage'
    FROM trader_behaviour_labels
    UNION SELECT blockchain, address, 'trader_dex_diversity', diversity_label, 'dex', 'usage'
    FROM trader_behaviour_labels
    UNION SELECT blockchain, address, 'smart_dex_traders', 'Top 10% Dex Traders (Retail)', 'dex',
        'persona'
    FROM smart_trader_labels
    UNION SELECT blockchain, address, 'nft_traders_volume_usd', label_name, 'nft', 'usage'
    FROM nft_volume_labels
    UNION SELECT blockchain, miner, 'miners', 'Miner', 'infrastructure', 'persona' FROM chain_blocks
    UNION SELECT c.blockchain, c.from_address, 'contract_deployers', 'Contract Deployer',
        'infrastructure', 'persona'
    FROM creations c ANTI JOIN creations own
        ON own.blockchain = c.blockchain AND own.contract_address = c.from_address
    UNION SELECT blockchain, recipient, 'flashloan_users', project || ' Flashloan User',
        'infrastructure', 'persona'
    FROM lending_flash_loans
    UNION SELECT blockchain, depositor, 'stakers',
        if(count(entity) OVER (PARTITION BY blockchain, depositor) = 0, 'Unidentified staker', entity),
        'infrastructure', 'identifier'
    FROM staking_deposits
    UNION SELECT blockchain, address, 'names', first(domain_name ORDER BY block_time, domain_name),
        'social', 'identifier'
    FROM name_records_latest GROUP BY 1, 2
)
FROM labels WHERE COLUMNS(*) IS NOT NULL
