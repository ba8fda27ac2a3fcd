WITH heads AS (
    SELECT *, (
        SELECT max(msg_offset) + 1
            FROM send_receipts r WHERE r.partition_id = c.partition_id AND logged_at <= planned_at
    ) AS head_offset
    FROM checkpoint_offsets c
)
SELECT
    batch_id, partition_id, next_offset, head_offset,
    CASE WHEN head_offset IS NOT NULL THEN greatest(0, head_offset - next_offset) END AS lag_offsets,
    next_offset - lag(next_offset) OVER (PARTITION BY partition_id ORDER BY batch_id) AS advanced,
    CAST(trunc((epoch_us(committed_at) - epoch_us(planned_at)) / 1000) AS BIGINT) AS duration_ms
FROM heads
