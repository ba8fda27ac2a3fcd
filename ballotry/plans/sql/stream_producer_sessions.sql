WITH marked AS (
    SELECT *, msg_time > lag(msg_time) OVER (PARTITION BY partition_id ORDER BY msg_time) + INTERVAL 5 MINUTE AS begins
    FROM voter_messages
), numbered AS (
    SELECT *, count(CASE WHEN begins THEN 1 END) OVER (PARTITION BY partition_id ORDER BY msg_time) AS session_no
    FROM marked
)
SELECT
    partition_id,
    min(msg_time) AS first_time,
    max(msg_time) AS last_time,
    count(*) AS messages,
    CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes
FROM numbered
GROUP BY partition_id, session_no
