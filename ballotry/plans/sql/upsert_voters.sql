WITH incoming AS (
    SELECT * EXCLUDE (partition_id, msg_offset, person_index, msg_time)
    FROM eligible_persons
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY msg_time DESC, partition_id DESC, msg_offset DESC, person_index DESC) = 1
)
SELECT *, 'kept' AS merge_action FROM voters WHERE id NOT IN (SELECT id FROM incoming)
UNION ALL
SELECT *, 'unchanged' FROM (SELECT * FROM incoming INTERSECT SELECT * FROM voters)
UNION ALL
SELECT *, CASE WHEN id IN (SELECT id FROM voters) THEN 'updated' ELSE 'inserted' END
FROM (SELECT * FROM incoming EXCEPT SELECT * FROM voters)
