SELECT
    ['day_candidate', 'day', 'candidate', 'total'][grouping(vote_date, candidate_id) + 1] AS grain,
    vote_date,
    candidate_id,
    count(*) AS vote_count,
    count(DISTINCT voter_id) AS distinct_voters
FROM (SELECT *, CAST(voting_time AS DATE) AS vote_date FROM votes)
GROUP BY CUBE (vote_date, candidate_id)
HAVING count(*) > 0
