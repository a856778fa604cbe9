-- uses: valid_events, coin_prices
WITH steps AS (
    SELECT *, p ->> 'lienId' AS lien_id, if(event_name = 'LoanTaken', p, NULL) AS taken,
        if(event_name IN ('LoanTaken', 'LoanRefinanced'), p, NULL) AS funded
    FROM valid_events
    WHERE event_name IN ('LoanTaken', 'LoanRefinanced', 'LoanRepaid', 'LoanSeized')
)
SELECT blockchain, tx_hash, evt_index, block_time, lien_id, event_name,
    last_value(funded ->> 'lender' IGNORE NULLS) OVER so_far AS lender,
    last_value(taken ->> 'borrower' IGNORE NULLS) OVER so_far AS borrower,
    last_value(taken ->> 'collection' IGNORE NULLS) OVER so_far AS collection_address,
    (funded ->> 'amount')::DOUBLE / 1e18 AS amount, amount * usd AS amount_usd
FROM steps
LEFT JOIN coin_prices ON chain = blockchain AND price_minute = date_trunc('minute', block_time)
WINDOW loan AS (PARTITION BY blockchain, contract_address, lien_id),
    so_far AS (loan ORDER BY block_number, evt_index, tx_hash)
QUALIFY count(taken) OVER loan > 0
