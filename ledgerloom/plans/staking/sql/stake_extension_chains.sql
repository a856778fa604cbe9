-- uses: valid_events
WITH RECURSIVE steps AS (
    SELECT *, p ->> 'tokenId' AS token_id, (p ->> 'amount')::BIGNUM AS amount,
        row_number() OVER (PARTITION BY blockchain, contract_address, token_id
            ORDER BY block_number, evt_index, tx_hash) AS n
    FROM valid_events WHERE event_name IN ('TrancheDeposit', 'TrancheExtended')
),
links AS (
    SELECT blockchain, tx_hash, evt_index, contract_address, token_id, 1 AS chain_level,
        p ->> 'tranche' AS initial_tranche, p ->> 'tranche' AS current_tranche, amount AS total, n
    FROM steps WHERE event_name = 'TrancheDeposit'
    UNION ALL
    SELECT blockchain, s.tx_hash, s.evt_index, contract_address, token_id, chain_level + 1,
        initial_tranche, p ->> 'newTranche', total + amount, s.n
    FROM links l JOIN steps s USING (blockchain, contract_address, token_id)
    WHERE s.n = l.n + 1 AND event_name = 'TrancheExtended' AND (p ->> 'tranche') = current_tranche
)
SELECT * EXCLUDE (total, n), TRY_CAST(total::VARCHAR AS DECIMAL(38, 0)) AS total_raw,
    n = max(n) OVER (PARTITION BY blockchain, contract_address, token_id, n - chain_level)
        AS is_last
FROM links
