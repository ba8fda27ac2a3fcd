WITH cast_votes AS (
    SELECT date_trunc('hour', voting_time) AS hour_start, count(*) AS n FROM votes GROUP BY ALL
), debuts AS (
    SELECT hour_start, count(*) AS n
    FROM (SELECT date_trunc('hour', min(voting_time)) AS hour_start FROM votes GROUP BY voter_id)
    GROUP BY ALL
), all_hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM cast_votes
)
SELECT
    hour_start,
    coalesce(cast_votes.n, 0) AS vote_count,
    coalesce(debuts.n, 0) AS new_voters,
    CAST(sum(cast_votes.n) OVER (ORDER BY hour_start) AS BIGINT) AS running_votes,
    CAST(sum(debuts.n) OVER (ORDER BY hour_start) AS BIGINT) AS running_voters
FROM all_hours
LEFT JOIN cast_votes USING (hour_start)
LEFT JOIN debuts USING (hour_start)
