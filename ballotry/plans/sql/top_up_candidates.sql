WITH newcomers AS (
    SELECT *
    FROM candidate_pool
    WHERE id NOT IN (SELECT id FROM partial_candidates)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reply_id) = 1
)
SELECT *, false AS added FROM partial_candidates
UNION ALL
SELECT * EXCLUDE (reply_id), true
FROM newcomers
QUALIFY row_number() OVER (ORDER BY reply_id) <= 3 - (SELECT count(*) FROM partial_candidates)
