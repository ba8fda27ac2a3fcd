WITH counts AS (
    SELECT voting_time, candidate_id, count(*) AS n FROM votes JOIN roster USING (candidate_id) GROUP BY ALL
), grid AS (
    SELECT voting_time, unnest((SELECT list(candidate_id) FROM roster)) AS candidate_id
    FROM (SELECT DISTINCT voting_time FROM counts)
), totals AS (
    SELECT
        voting_time, candidate_id,
        CAST(sum(coalesce(n, 0)) OVER (PARTITION BY candidate_id ORDER BY voting_time) AS BIGINT) AS total
    FROM grid
    LEFT JOIN counts USING (voting_time, candidate_id)
), leaders AS (
    SELECT
        voting_time,
        first(candidate_id ORDER BY total DESC, candidate_id) AS leader_id,
        list(total ORDER BY total DESC) AS best
    FROM totals
    GROUP BY voting_time
)
SELECT
    voting_time,
    leader_id,
    lag(leader_id) OVER (ORDER BY voting_time) AS previous_leader_id,
    best[1] AS leader_votes,
    best[1] - coalesce(best[2], 0) AS margin
FROM leaders
QUALIFY leader_id IS DISTINCT FROM previous_leader_id
