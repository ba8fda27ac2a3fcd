SELECT partition_id, msg_offset, person_index, id AS voter_id, candidate_id,
    date_trunc('second', msg_time) AS voting_time
FROM eligible_persons
JOIN roster ON number = CAST('0x' || left(md5('42:' || id), 8) AS BIGINT) % (SELECT count(*) FROM roster)
