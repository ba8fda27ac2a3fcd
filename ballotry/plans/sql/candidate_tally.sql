WITH counts AS (
    SELECT id AS candidate_id, min(full_name) AS full_name,
        (SELECT count(*) FROM votes WHERE votes.candidate_id = id) AS vote_count
    FROM candidates
    GROUP BY id
)
SELECT
    *,
    100 * vote_count / nullif(sum(vote_count) OVER (), 0) AS share_pct,
    rank() OVER (ORDER BY vote_count DESC) AS place,
    max(vote_count) OVER () - vote_count AS behind_leader
FROM counts
