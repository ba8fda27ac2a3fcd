SELECT
    voter_id,
    count(*) AS distinct_votes,
    count(DISTINCT candidate_id) AS distinct_candidates,
    min(voting_time) AS first_time,
    list_sort(list(voting_time))[2] AS second_time,
    max(voting_time) AS last_time
FROM (SELECT DISTINCT * FROM votes)
GROUP BY voter_id
HAVING count(*) > 1
