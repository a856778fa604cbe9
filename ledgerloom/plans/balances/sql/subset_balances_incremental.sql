-- uses: balances_daily, address_registry
SELECT b.* FROM balances_daily b
JOIN address_registry r ON r.blockchain = b.blockchain AND address = wallet_address
WHERE category IN ('exchange', 'treasury') AND token_standard IN ('native', 'erc20')
