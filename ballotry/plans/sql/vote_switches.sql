WITH ends AS (
    SELECT
        first(candidate_id ORDER BY voting_time, candidate_id) AS first_id,
        last(candidate_id ORDER BY voting_time, candidate_id) AS last_id
    FROM (SELECT DISTINCT * FROM votes)
    GROUP BY voter_id
    HAVING count(*) > 1
)
SELECT first_id, last_id, count(*) AS voters, 100 * count(*) / sum(count(*)) OVER (PARTITION BY first_id) AS first_pct
FROM ends
GROUP BY first_id, last_id
