SELECT
    state,
    row_number() OVER (PARTITION BY state ORDER BY md5('recount:' || voter_id), voter_id) AS draw_no,
    voter_id, candidate_id, voting_time,
    count(*) OVER (PARTITION BY state) / least(50, count(*) OVER (PARTITION BY state)) AS weight
FROM first_ballots
JOIN profiles USING (voter_id)
QUALIFY draw_no <= 50
