WITH spread AS (
    SELECT date_trunc('minute', voting_time) - to_minutes(unnest([0, 1, 2, 3, 4])) AS window_start, candidate_id
    FROM votes
)
SELECT
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    candidate_id,
    count(*) AS vote_count,
    count(*) / 5 AS votes_per_minute,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS window_pct
FROM spread
GROUP BY window_start, candidate_id
