SELECT
    voter_id,
    min(here) AS cluster_id,
    count(*) AS cluster_size,
    count(*) FILTER (here IN (SELECT voter_id FROM votes)) AS voting_ids
FROM reachable_ids
GROUP BY voter_id
