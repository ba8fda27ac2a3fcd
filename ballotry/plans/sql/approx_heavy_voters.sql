SELECT voter_id, count(*) AS approx_votes, (SELECT count(*) FROM votes) AS total_votes
FROM votes
GROUP BY voter_id
HAVING count(*) * 1000 >= (SELECT count(*) FROM votes)
