SELECT
    state,
    candidate_id,
    count(*) AS vote_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY state) AS state_pct,
    100 * sum(count(*)) OVER (PARTITION BY candidate_id) / sum(count(*)) OVER () AS overall_pct
FROM votes
JOIN profiles USING (voter_id)
GROUP BY state, candidate_id
