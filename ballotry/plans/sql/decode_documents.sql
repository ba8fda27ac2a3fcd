WITH persons AS (
    SELECT
        partition_id, msg_offset, msg_time, document -> '$.info' AS info,
        unnest(results) AS person, generate_subscripts(results, 1) AS place
    FROM message_documents
)
SELECT
    partition_id, msg_offset, CAST(place - 1 AS INTEGER) AS person_index, msg_time,
    person ->> '$.gender' AS gender,
    person ->> '$.name.title' AS name_title,
    person ->> '$.name.first' AS name_first,
    person ->> '$.name.last' AS name_last,
    CASE WHEN json_type(person, '$.location.street.number') LIKE '%BIGINT'
        THEN TRY_CAST(person ->> '$.location.street.number' AS INTEGER) END AS location_street_number,
    person ->> '$.location.street.name' AS location_street_name,
    person ->> '$.location.city' AS location_city,
    person ->> '$.location.state' AS location_state,
    person ->> '$.location.country' AS location_country,
    CASE WHEN json_type(person, '$.location.postcode') LIKE '%BIGINT'
        THEN TRY_CAST(person ->> '$.location.postcode' AS INTEGER) END AS location_postcode,
    person ->> '$.location.coordinates.latitude' AS location_coordinates_latitude,
    person ->> '$.location.coordinates.longitude' AS location_coordinates_longitude,
    person ->> '$.location.timezone.offset' AS location_timezone_offset,
    person ->> '$.location.timezone.description' AS location_timezone_description,
    person ->> '$.email' AS email,
    person ->> '$.login.uuid' AS login_uuid,
    person ->> '$.login.username' AS login_username,
    person ->> '$.dob.date' AS dob_date,
    CASE WHEN json_type(person, '$.dob.age') LIKE '%BIGINT'
        THEN TRY_CAST(person ->> '$.dob.age' AS INTEGER) END AS dob_age,
    person ->> '$.registered.date' AS registered_date,
    CASE WHEN json_type(person, '$.registered.age') LIKE '%BIGINT'
        THEN TRY_CAST(person ->> '$.registered.age' AS INTEGER) END AS registered_age,
    person ->> '$.phone' AS phone,
    person ->> '$.cell' AS cell,
    person ->> '$.id.name' AS id_name,
    person ->> '$.id.value' AS id_value,
    person ->> '$.picture.large' AS picture_large,
    person ->> '$.picture.medium' AS picture_medium,
    person ->> '$.picture.thumbnail' AS picture_thumbnail,
    person ->> '$.nat' AS nat,
    info ->> '$.seed' AS info_seed,
    CASE WHEN json_type(info, '$.results') LIKE '%BIGINT'
        THEN TRY_CAST(info ->> '$.results' AS INTEGER) END AS info_results,
    CASE WHEN json_type(info, '$.page') LIKE '%BIGINT'
        THEN TRY_CAST(info ->> '$.page' AS INTEGER) END AS info_page,
    info ->> '$.version' AS info_version
FROM persons
