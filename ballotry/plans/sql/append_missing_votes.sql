SELECT id AS voter_id, candidate_id, (SELECT max(voting_time) FROM votes) AS voting_time
FROM (SELECT id FROM voters WHERE age > 18 EXCEPT SELECT voter_id FROM votes)
JOIN roster ON number = CAST('0x' || left(md5('42:' || id), 8) AS BIGINT) % (SELECT count(*) FROM roster)
