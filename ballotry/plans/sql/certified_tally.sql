WITH counts AS (
    SELECT
        candidate_id,
        (SELECT count(*) FROM counted_votes v WHERE v.candidate_id = roster.candidate_id) AS ballots,
        (SELECT count(*) FROM votes v WHERE v.candidate_id = roster.candidate_id) AS stored
    FROM roster
)
SELECT
    candidate_id,
    ballots,
    stored - ballots AS discarded,
    100 * ballots / nullif(sum(ballots) OVER (), 0) AS share_pct,
    rank() OVER (ORDER BY ballots DESC) AS place,
    ballots > 0 AND count(*) OVER (ORDER BY ballots DESC) = 1 AS winner
FROM counts
