WITH spans AS (
    SELECT
        time_bucket(INTERVAL 30 SECOND, msg_time) AS batch_start,
        count(*) AS messages,
        CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
        count(*) FILTER (results IS NULL) AS undecodable
    FROM message_documents
    GROUP BY ALL
)
SELECT
    spans.*,
    count(person_index) AS persons,
    count(person_index) FILTER (age IS NULL) AS no_age,
    count(*) FILTER (age <= 18) AS underage,
    count(*) FILTER (age > 18 AND id || full_name IS NULL) AS incomplete,
    count(*) FILTER (age > 18 AND id || full_name IS NOT NULL) AS accepted
FROM spans
LEFT JOIN message_persons ON time_bucket(INTERVAL 30 SECOND, msg_time) = batch_start
GROUP BY ALL
