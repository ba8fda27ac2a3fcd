SELECT hour_start, hour_start + INTERVAL 1 HOUR AS hour_end, candidate_id, count(*) AS vote_count
FROM (SELECT date_trunc('hour', voting_time) AS hour_start, candidate_id FROM votes)
GROUP BY hour_start, candidate_id
