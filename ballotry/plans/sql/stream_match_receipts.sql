SELECT m.partition_id, m.msg_offset, msg_time, count(logged_at) > 0 AS confirmed, min(logged_at) AS confirmed_at
FROM voter_messages m
LEFT JOIN send_receipts r
    ON r.partition_id = m.partition_id
    AND r.msg_offset = m.msg_offset
    AND logged_at BETWEEN msg_time AND msg_time + INTERVAL 60 SECOND
GROUP BY ALL
