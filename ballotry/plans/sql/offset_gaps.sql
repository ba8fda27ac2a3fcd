SELECT
    partition_id,
    lag(msg_offset) OVER in_order + 1 AS gap_start,
    msg_offset - 1 AS gap_end,
    msg_offset - lag(msg_offset) OVER in_order - 1 AS missing,
    lag(msg_time) OVER in_order AS time_before,
    msg_time AS time_after
FROM voter_messages
WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing > 0
