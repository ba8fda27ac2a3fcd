WITH stored AS (
    SELECT id AS voter_id, age, 'voters' AS place FROM voters
    UNION ALL SELECT voter_id, NULL, 'votes' FROM votes
    UNION ALL SELECT id, age, 'archive' FROM message_persons WHERE id IS NOT NULL
)
SELECT
    voter_id,
    coalesce(max(age) <= 18, false) AS erased,
    if(erased, count(*), 0) AS removed_rows,
    if(erased, 0, count(*) FILTER (place = 'voters')) AS voter_rows,
    if(erased, 0, count(*) FILTER (place = 'votes')) AS vote_rows,
    if(erased, 0, count(*) FILTER (place = 'archive')) AS archive_rows
FROM stored
GROUP BY voter_id
