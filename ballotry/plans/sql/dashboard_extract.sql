WITH cards AS (
    SELECT id, min(full_name) AS candidate_name, min(picture_url) AS picture_url FROM candidates GROUP BY id
)
SELECT
    v.*, CAST(voting_time AS DATE) AS vote_date, candidate_name, picture_url,
    p.voter_id IS NOT NULL AS registered, gender, age, state, city
FROM votes v
LEFT JOIN cards ON cards.id = v.candidate_id
LEFT JOIN profiles p ON p.voter_id = v.voter_id
