SELECT
    ['city', 'state', '', 'total'][grouping(state, city) + 1] AS grain,
    state,
    city,
    count(*) AS registered,
    count(*) FILTER (has_voted) AS voted,
    100 * count(*) FILTER (has_voted) / count(*) AS turnout_pct
FROM (SELECT *, voter_id IN (SELECT voter_id FROM votes) AS has_voted FROM profiles)
GROUP BY ROLLUP (state, city)
HAVING count(*) > 0
