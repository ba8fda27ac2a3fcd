WITH RECURSIVE raked (step, traits, candidate_id, weight) AS (
    SELECT
        0,
        [state, gender, CASE WHEN age < 30 THEN 'a' WHEN age < 45 THEN 'b' WHEN age < 60 THEN 'c'
            WHEN age >= 60 THEN 'd' END],
        candidate_id,
        CASE WHEN candidate_id IS NOT NULL THEN CAST(1 AS DOUBLE) END
    FROM profiles
    LEFT JOIN first_ballots USING (voter_id)
    UNION ALL
    SELECT step + 1, traits, candidate_id, weight * count(*) OVER alike / sum(weight) OVER alike
    FROM raked
    WHERE step < 30
    WINDOW alike AS (PARTITION BY traits[step % 3 + 1])
)
SELECT
    candidate_id,
    count(*) AS ballots,
    sum(weight) AS projected_votes,
    100 * sum(weight) / sum(sum(weight)) OVER () AS projected_pct
FROM raked
WHERE step = 30 AND candidate_id IS NOT NULL
GROUP BY candidate_id
