WITH days AS (
    SELECT run_date, count(*) AS replies, count(body) FILTER (status = 200) AS published
    FROM api_replies
    GROUP BY run_date
), outcomes AS (
    SELECT
        *,
        (SELECT least(3, count(DISTINCT id)) FROM reply_verdicts v
         WHERE verdict = 'eligible' AND v.run_date <= days.run_date) AS candidates_stored,
        (SELECT count(*) FROM reply_persons p
         WHERE p.run_date = days.run_date AND status = 200 AND age > 18 AND id || full_name IS NOT NULL) AS adults
    FROM days
)
SELECT
    run_date, replies, published,
    candidates_stored - lag(candidates_stored, 1, 0) OVER (ORDER BY run_date) AS candidates_added,
    adults AS voters_added,
    adults AS votes_added,
    CAST(sum(adults) OVER (ORDER BY run_date) AS BIGINT) AS total_votes
FROM outcomes
