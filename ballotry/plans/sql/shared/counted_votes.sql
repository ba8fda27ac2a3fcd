SELECT *
FROM votes
WHERE voter_id IN (SELECT id FROM voters WHERE age > 18) AND candidate_id IN (SELECT id FROM candidates)
QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY voting_time, candidate_id) = 1
