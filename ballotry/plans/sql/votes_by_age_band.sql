WITH banded AS (
    SELECT
        candidate_id,
        age,
        CASE
            WHEN age BETWEEN 19 AND 29 THEN '19-29'
            WHEN age BETWEEN 30 AND 44 THEN '30-44'
            WHEN age BETWEEN 45 AND 59 THEN '45-59'
            WHEN age >= 60 THEN '60+'
            ELSE 'other'
        END AS age_band
    FROM votes
    LEFT JOIN profiles USING (voter_id)
)
SELECT
    age_band,
    candidate_id,
    count(*) AS vote_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY age_band) AS band_pct,
    avg(age) AS mean_age
FROM banded
GROUP BY age_band, candidate_id
