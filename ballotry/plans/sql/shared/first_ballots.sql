SELECT *
FROM votes
QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY voting_time, candidate_id) = 1
