SELECT
    partition_id,
    msg_offset,
    first_value(partition_id) OVER copies AS original_partition,
    first_value(msg_offset) OVER copies AS original_offset,
    row_number() OVER copies AS copy_no,
    (epoch_us(msg_time) - epoch_us(first_value(msg_time) OVER copies)) // 1000 AS delay_ms
FROM voter_messages
WHERE octet_length(msg_value) > 0
WINDOW copies AS (PARTITION BY msg_value ORDER BY msg_time, partition_id, msg_offset)
QUALIFY copy_no > 1
