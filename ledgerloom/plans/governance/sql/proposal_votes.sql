-- uses: valid_events
SELECT blockchain, tx_hash, evt_index, block_time, contract_address,
    p ->> 'proposalId' AS proposal_id, p ->> 'voter' AS voter,
    CASE p ->> 'support' WHEN '0' THEN 'against' WHEN '1' THEN 'for' WHEN '2' THEN 'abstain' END
        AS choice,
    (p ->> 'weight')::DOUBLE / 1e18 AS votes,
    1e20 * votes / nullif((sum((p ->> 'weight')::BIGNUM) OVER proposal)::DOUBLE, 0)
        AS votes_percentage
FROM valid_events WHERE event_name = 'VoteCast'
WINDOW proposal AS (PARTITION BY blockchain, contract_address, p ->> 'proposalId')
