WITH stored AS (
    SELECT partition_id, msg_time, (
        SELECT min(committed_at)
        FROM checkpoint_offsets c
        WHERE c.partition_id = m.partition_id AND next_offset > msg_offset
    ) AS stored_at
    FROM voter_messages m
), latencies AS (
    SELECT *, CAST(trunc((epoch_us(stored_at) - epoch_us(msg_time)) / 1000) AS BIGINT) AS latency FROM stored
)
SELECT
    partition_id,
    date_trunc('hour', msg_time) AS hour_start,
    count(*) AS messages,
    count(*) - count(stored_at) AS pending,
    avg(latency) AS mean_ms,
    max(latency) AS worst_ms
FROM latencies
GROUP BY ALL
