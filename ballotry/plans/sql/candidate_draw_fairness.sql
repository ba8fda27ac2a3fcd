WITH drawn AS (
    SELECT voting_time, min(candidate_id) AS candidate_id
    FROM votes
    GROUP BY voting_time
    HAVING count(DISTINCT voter_id) >= 5 AND count(DISTINCT votes.candidate_id) = 1
), residuals AS (
    SELECT *, (draws - expected) / nullif(sqrt(expected), 0) AS residual
    FROM (
        SELECT candidate_id, count(voting_time) AS draws, avg(count(voting_time)) OVER () AS expected
        FROM roster
        LEFT JOIN drawn USING (candidate_id)
        GROUP BY candidate_id
    )
)
SELECT *, sum(residual * residual) OVER () AS chi_square FROM residuals
