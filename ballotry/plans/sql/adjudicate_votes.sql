SELECT
    v.*,
    CASE
        WHEN v.voter_id NOT IN (SELECT id FROM voters) THEN 'unknown_voter'
        WHEN v.voter_id NOT IN (SELECT id FROM voters WHERE age > 18) THEN 'ineligible'
        WHEN v.candidate_id NOT IN (SELECT id FROM candidates) THEN 'unknown_candidate'
        WHEN v.candidate_id = c.candidate_id AND v.voting_time = c.voting_time THEN 'counted'
        WHEN v.candidate_id = c.candidate_id THEN 'repeat'
        ELSE 'conflict'
    END AS verdict
FROM (SELECT *, count(*) AS copies FROM votes GROUP BY ALL) v
LEFT JOIN counted_votes c ON c.voter_id = v.voter_id
