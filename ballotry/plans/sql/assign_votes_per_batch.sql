WITH batched AS (
    SELECT *, CAST(floor(epoch_us(msg_time) // 1000000 / 30) AS BIGINT) AS batch_id FROM eligible_persons
)
SELECT
    partition_id, msg_offset, person_index, id AS voter_id, batch_id, candidate_id,
    make_timestamp((batch_id + 1) * 30000000) AS voting_time
FROM batched
JOIN roster ON number = CAST('0x' || left(md5('42:' || batch_id), 8) AS BIGINT) % (SELECT count(*) FROM roster)
