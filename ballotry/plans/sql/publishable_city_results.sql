WITH in_cities AS (
    SELECT state, city, candidate_id, count(*) OVER w >= 10 AND count(DISTINCT candidate_id) OVER w > 1 AS shows_city
    FROM counted_votes JOIN profiles USING (voter_id)
    WINDOW w AS (PARTITION BY state, city)
), in_states AS (
    SELECT *, shows_city OR count(*) OVER w >= 10 AND count(DISTINCT candidate_id) OVER w > 1 AS shows_state
    FROM in_cities
    WINDOW w AS (PARTITION BY state, shows_city)
), in_areas AS (
    SELECT
        CASE WHEN shows_city THEN 'city' WHEN shows_state THEN 'rest_of_state' ELSE 'rest_of_country' END AS area,
        if(shows_state, state, NULL) AS state,
        if(shows_city, city, NULL) AS city,
        candidate_id
    FROM in_states
), judged AS (
    SELECT *, count(*) OVER w AS size, count(*) OVER w >= 10 AND count(DISTINCT candidate_id) OVER w > 1 AS is_safe
    FROM in_areas
    WINDOW w AS (PARTITION BY area, state, city)
), covered AS (
    SELECT
        *,
        bool_or(is_safe) OVER () AS shows_candidate,
        NOT bool_and(is_safe) OVER ()
            AND dense_rank() OVER (ORDER BY is_safe, size, area, state NULLS FIRST, city NULLS FIRST) <= 2 AS is_merged
    FROM judged
), cells AS (
    SELECT
        CASE WHEN NOT shows_candidate THEN 'withheld' WHEN is_merged THEN 'rest_of_country' ELSE area END AS area,
        if(is_merged, NULL, state) AS state,
        if(is_merged, NULL, city) AS city,
        if(shows_candidate, candidate_id, NULL) AS candidate_id,
        count(*) AS ballots
    FROM covered
    GROUP BY ALL
)
SELECT *, 100 * ballots / sum(ballots) OVER (PARTITION BY area, state, city) AS area_pct
FROM cells
