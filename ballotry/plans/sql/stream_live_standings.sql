WITH counts AS (
    SELECT 'total' AS grain, CAST(NULL AS VARCHAR) AS state, candidate_id, count(voter_id) AS vote_count
    FROM roster
    LEFT JOIN votes USING (candidate_id)
    GROUP BY candidate_id
    UNION ALL
    SELECT 'state', state, candidate_id, count(*)
    FROM votes
    JOIN roster USING (candidate_id)
    LEFT JOIN profiles USING (voter_id)
    GROUP BY state, candidate_id
)
SELECT *, rank() OVER (PARTITION BY grain, state ORDER BY vote_count DESC) AS place FROM counts
