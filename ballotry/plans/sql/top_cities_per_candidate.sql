WITH cities AS (
    SELECT candidate_id, state, city, count(DISTINCT voter_id) AS supporters
    FROM votes
    JOIN profiles USING (voter_id)
    JOIN roster USING (candidate_id)
    WHERE state IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
)
SELECT
    candidate_id,
    row_number() OVER (PARTITION BY candidate_id ORDER BY supporters DESC, state, city) AS place,
    state, city, supporters
FROM cities
QUALIFY place <= 10
