WITH located AS (SELECT * FROM votes LEFT JOIN profiles USING (voter_id))
SELECT 'state_gender' AS grain, candidate_id, state, gender, count(*) AS vote_count FROM located GROUP BY ALL
UNION ALL
SELECT 'state', candidate_id, state, NULL, count(*) FROM located GROUP BY ALL
UNION ALL
SELECT 'gender', candidate_id, NULL, gender, count(*) FROM located GROUP BY ALL
UNION ALL
SELECT 'total', candidate_id, NULL, NULL, count(*) FROM located GROUP BY ALL
