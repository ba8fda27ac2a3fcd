WITH counts AS (
    SELECT state, candidate_id, count(*) AS n
    FROM votes
    JOIN profiles USING (voter_id)
    JOIN roster USING (candidate_id)
    GROUP BY ALL
), ranked AS (
    SELECT
        state,
        list(candidate_id ORDER BY n DESC, candidate_id) AS ids,
        list(n ORDER BY n DESC) AS ns,
        CAST(sum(n) AS BIGINT) AS state_votes
    FROM counts
    GROUP BY state
)
SELECT
    state,
    ids[1] AS leader_id,
    ns[1] AS leader_votes,
    ids[2] AS runner_up_id,
    coalesce(ns[2], 0) AS runner_up_votes,
    state_votes,
    100 * (leader_votes - runner_up_votes) / state_votes AS margin_pct
FROM ranked
