WITH per_voter AS (
    SELECT voter_id AS subject_id, count(*) AS row_count, count(DISTINCT v) AS distinct_rows
        FROM votes v GROUP BY voter_id
)
SELECT 'repeat_vote' AS finding, * FROM per_voter WHERE row_count > 1
UNION ALL
SELECT 'orphan_voter', * FROM per_voter WHERE subject_id NOT IN (SELECT id FROM voters)
UNION ALL
SELECT 'duplicate_voter', id, count(*), count(DISTINCT v) FROM voters v GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_candidate', id, count(*), count(DISTINCT c) FROM candidates c GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'orphan_candidate', candidate_id, count(*), count(DISTINCT v)
FROM votes v
WHERE candidate_id NOT IN (SELECT id FROM candidates)
GROUP BY candidate_id
