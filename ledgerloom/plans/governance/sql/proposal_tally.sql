-- uses: valid_events
WITH actions AS (
    SELECT *, p ->> 'proposalId' AS proposal_id, if(event_name = 'VoteCast', p, NULL) AS vote,
        (vote ->> 'weight')::HUGEINT AS weight, vote ->> 'support' AS support,
        vote ->> 'voter' AS voter, coalesce(weight, 0)::VARCHAR::BIGNUM AS exact
    FROM valid_events WHERE event_name IN ('ProposalCreated', 'VoteCast', 'ProposalCanceled')
)
SELECT blockchain, contract_address, proposal_id,
    coalesce((sum(exact) FILTER (support = '1'))::DOUBLE, 0) / 1e18 AS weight_for,
    coalesce((sum(exact) FILTER (support = '0'))::DOUBLE, 0) / 1e18 AS weight_against,
    coalesce((sum(exact) FILTER (support = '2'))::DOUBLE, 0) / 1e18 AS weight_abstain,
    count(DISTINCT voter) AS voters, first(voter ORDER BY weight DESC, voter) AS top_voter,
    1e2 * max(weight) / nullif(sum(exact)::DOUBLE, 0) AS top_voter_percentage,
    CASE WHEN bool_or(event_name = 'ProposalCanceled') THEN 'cancelled'
        WHEN (first(p ->> 'endTime' ORDER BY block_number, evt_index, tx_hash)
            FILTER (event_name = 'ProposalCreated'))::DOUBLE > epoch(TIMESTAMP '2024-03-03 12:00')
            THEN 'active'
        WHEN sum(exact)::DOUBLE > 0 AND sum(if(support = '1', exact, -exact))::DOUBLE >= 0
            THEN 'success'
        ELSE 'defeated' END AS proposal_status
FROM actions GROUP BY ALL HAVING bool_or(event_name = 'ProposalCreated')
