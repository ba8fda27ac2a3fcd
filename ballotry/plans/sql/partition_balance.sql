WITH days AS (
    SELECT
        CAST(msg_time AS DATE) AS msg_date,
        partition_id,
        count(*) AS messages,
        CAST(sum(coalesce(octet_length(msg_value), 0)) AS BIGINT) AS value_bytes,
        max(in_its_minute) AS peak_per_minute
    FROM (
        SELECT *, count(*) OVER (PARTITION BY partition_id, date_trunc('minute', msg_time)) AS in_its_minute
        FROM voter_messages
    )
    GROUP BY ALL
)
SELECT *, messages / avg(messages) OVER (PARTITION BY msg_date) AS load_factor
FROM days
