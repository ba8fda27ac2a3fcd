WITH marked AS (
    SELECT *, (street, city, state) IS DISTINCT FROM lag((street, city, state)) OVER in_order AS moved
    FROM eligible_persons
    WINDOW in_order AS (PARTITION BY id ORDER BY msg_time, partition_id, msg_offset, person_index)
), numbered AS (
    SELECT *, CAST(count(CASE WHEN moved THEN 1 END) OVER in_order AS INTEGER) AS version_no
    FROM marked
    WINDOW in_order AS (PARTITION BY id ORDER BY msg_time, partition_id, msg_offset, person_index)
)
SELECT
    id AS voter_id, version_no, street, city, state,
    min(msg_time) AS valid_from,
    lead(min(msg_time)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY id, version_no, street, city, state
