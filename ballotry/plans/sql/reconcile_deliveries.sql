WITH acknowledged AS (
    SELECT partition_id, msg_offset, count(*) AS n, min(logged_at) AS first_logged
    FROM send_receipts
    WHERE partition_id IS NOT NULL AND msg_offset IS NOT NULL
    GROUP BY ALL
)
SELECT
    partition_id,
    msg_offset,
    CASE WHEN msg_time IS NULL THEN 'lost'
        WHEN n IS NULL THEN 'unacknowledged' ELSE 'acknowledged_again' END AS problem,
    coalesce(n, 0) AS acknowledgements,
    first_logged,
    msg_time
FROM acknowledged
FULL JOIN voter_messages USING (partition_id, msg_offset)
WHERE msg_time IS NULL OR n IS DISTINCT FROM 1
