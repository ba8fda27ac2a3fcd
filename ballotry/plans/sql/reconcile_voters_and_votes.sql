WITH counts AS (
    SELECT voter_id, coalesce(a.n, 0) AS voter_rows, coalesce(b.n, 0) AS vote_rows, last_vote
    FROM (SELECT id AS voter_id, count(*) AS n FROM voters GROUP BY id) a
    FULL JOIN (SELECT voter_id, count(*) AS n, max(voting_time) AS last_vote FROM votes GROUP BY voter_id) b
        USING (voter_id)
)
SELECT
    voter_id, voter_rows, vote_rows,
    CASE
        WHEN vote_rows = 0 THEN 'no_vote'
        WHEN voter_rows = 0 THEN 'no_voter'
        WHEN vote_rows < voter_rows THEN 'fewer_votes'
        ELSE 'more_votes'
    END AS mismatch,
    last_vote
FROM counts
WHERE voter_rows <> vote_rows
