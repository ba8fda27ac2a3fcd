WITH kept AS (
    SELECT candidate_id
    FROM counted_votes
    JOIN (SELECT voter_id, min(here) AS person FROM reachable_ids GROUP BY voter_id) USING (voter_id)
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY voting_time, candidate_id) = 1
), counts AS (
    SELECT
        candidate_id,
        (SELECT count(*) FROM counted_votes v WHERE v.candidate_id = roster.candidate_id) AS ballots,
        (SELECT count(*) FROM kept v WHERE v.candidate_id = roster.candidate_id) AS persons
    FROM roster
)
SELECT
    *,
    ballots - persons AS surplus,
    100 * persons / nullif(sum(persons) OVER (), 0) AS share_pct,
    rank() OVER (ORDER BY persons DESC) AS place
FROM counts
