WITH delays AS (
    SELECT *, epoch_us(max(msg_time) OVER (PARTITION BY partition_id ORDER BY msg_offset))
        - epoch_us(msg_time) AS delay_us
    FROM voter_messages
)
SELECT
    partition_id,
    date_trunc('hour', msg_time) AS hour_start,
    count(*) FILTER (delay_us <= 600000000) AS on_time,
    count(*) FILTER (delay_us > 600000000) AS late,
    max(delay_us) // 1000 AS worst_delay_ms
FROM delays
GROUP BY ALL
