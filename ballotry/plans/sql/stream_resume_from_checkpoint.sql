SELECT
    partition_id, msg_offset, person_index, id AS voter_id,
    EXISTS (
        SELECT 1 FROM checkpoint_offsets c WHERE c.partition_id = p.partition_id AND p.msg_offset < next_offset
    ) AS replayed
FROM eligible_persons p
WHERE NOT EXISTS (
    SELECT 1 FROM checkpoint_offsets c
    WHERE c.partition_id = p.partition_id AND p.msg_offset < next_offset AND committed_at IS NOT NULL
)
