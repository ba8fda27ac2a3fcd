-- Every person on the topic, with the voter columns.
SELECT
    partition_id, msg_offset, CAST(place - 1 AS INTEGER) AS person_index, msg_time,
    person ->> '$.login.uuid' AS id,
    person ->> '$.name.first' AS first_name,
    person ->> '$.name.last' AS last_name,
    first_name || ' ' || last_name AS full_name,
    person ->> '$.dob.date' AS date_of_birth,
    person ->> '$.gender' AS gender,
    CASE WHEN json_type(person, '$.dob.age') LIKE '%BIGINT' THEN TRY_CAST(person ->> '$.dob.age' AS INTEGER) END AS age,
    person ->> '$.email' AS email,
    person ->> '$.phone' AS phone_number,
    coalesce(person ->> '$.location.street.name', '') AS street,
    person ->> '$.location.city' AS city,
    person ->> '$.location.state' AS state,
    person ->> '$.location.country' AS country,
    person ->> '$.nat' AS national_id
FROM (
    SELECT partition_id, msg_offset, msg_time, unnest(results) AS person, generate_subscripts(results, 1) AS place
    FROM message_documents
)
