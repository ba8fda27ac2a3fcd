WITH people AS (
    SELECT
        *,
        CASE WHEN age >= 60 THEN '60+' WHEN age >= 45 THEN '45-59' WHEN age >= 30 THEN '30-44'
            WHEN age >= 19 THEN '19-29' END AS band,
        CASE WHEN voter_id IN (SELECT voter_id FROM votes) THEN 'voted' ELSE 'did not vote' END AS turnout
    FROM profiles
), cast_votes AS (
    SELECT * FROM votes JOIN roster USING (candidate_id) LEFT JOIN people USING (voter_id)
), bars (page, figure, label, candidate_id, amount) AS (
    SELECT 'results', 'votes_by_day', strftime(voting_time, '%Y-%m-%d'), candidate_id, count(*)
        FROM cast_votes GROUP BY ALL
    UNION ALL SELECT 'results', 'votes_by_state', state, candidate_id, count(*) FROM cast_votes GROUP BY ALL
    UNION ALL SELECT 'results', 'votes_by_gender', gender, candidate_id, count(*) FROM cast_votes GROUP BY ALL
    UNION ALL SELECT 'results', 'votes_by_age_band', coalesce(band, 'other'), candidate_id, count(*)
        FROM cast_votes GROUP BY ALL
    UNION ALL SELECT 'results', 'votes', NULL, candidate_id, count(voter_id)
        FROM roster LEFT JOIN votes USING (candidate_id) GROUP BY ALL
    UNION ALL SELECT 'electorate', 'voters', NULL, NULL, count(*) FROM people HAVING count(*) > 0
    UNION ALL SELECT 'electorate', 'voters_by_turnout', turnout, NULL, count(*) FROM people GROUP BY ALL
    UNION ALL SELECT 'electorate', 'voters_by_state', state, NULL, count(*) FROM people GROUP BY ALL
    UNION ALL SELECT 'electorate', 'voters_by_gender', gender, NULL, count(*) FROM people GROUP BY ALL
    UNION ALL SELECT 'electorate', 'voters_by_age_band', coalesce(band, 'other'), NULL, count(*)
        FROM people GROUP BY ALL
)
SELECT
    page, figure, label, candidate_id,
    (SELECT min(full_name) FROM candidates WHERE id = candidate_id) AS candidate_name,
    amount,
    100 * amount / nullif(sum(amount) OVER (PARTITION BY figure), 0) AS figure_pct
FROM bars
