SELECT
    voting_time,
    count(*) AS vote_count,
    count(DISTINCT voter_id) AS distinct_voters,
    count(DISTINCT candidate_id) AS distinct_candidates,
    first(candidate_id ORDER BY n DESC, candidate_id) AS top_candidate_id,
    100 * max(n) / count(*) AS top_pct,
    distinct_candidates = 1 AND distinct_voters >= 5 AS bloc
FROM (SELECT *, count(*) OVER (PARTITION BY voting_time, candidate_id) AS n FROM votes)
GROUP BY voting_time
