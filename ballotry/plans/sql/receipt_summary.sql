SELECT
    log_date, topic, partition_id, error_text,
    count(*) AS log_lines,
    count(DISTINCT msg_offset) AS distinct_offsets,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY log_date) AS day_pct
FROM (SELECT *, CAST(logged_at AS DATE) AS log_date FROM send_receipts)
GROUP BY log_date, topic, partition_id, error_text
