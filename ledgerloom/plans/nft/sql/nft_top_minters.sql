-- uses: nft_mints, coin_currencies
SELECT blockchain, contract_address, buyer AS minter, count(*) AS mints,
    sum(amount_original) AS native_spent, max(block_time) AS last_mint_time,
    rank() OVER (PARTITION BY blockchain, contract_address ORDER BY count(*) DESC) AS minter_rank
FROM nft_mints SEMI JOIN coin_currencies USING (blockchain, currency_contract)
WHERE buyer IS NOT NULL AND amount_original IS NOT NULL GROUP BY 1, 2, 3
