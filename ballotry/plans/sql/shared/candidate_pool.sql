-- The candidate row of every eligible reply.
SELECT
    reply_id, id, first_name, last_name, full_name,
    left(date_of_birth, 10) AS date_of_birth,
    gender,
    TRY_CAST(trunc(TRY_CAST(person ->> '$.dob.age' AS DOUBLE)) AS INTEGER) AS age,
    email, phone_number,
    CASE WHEN json_type(person, '$.location.street.number') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
        THEN (person ->> '$.location.street.number') || ' ' || (person ->> '$.location.street.name') END AS street,
    city, state, country, national_id,
    person ->> '$.picture.large' AS picture_url
FROM reply_persons
WHERE person_index = 0 AND reply_id IN (SELECT reply_id FROM reply_verdicts WHERE verdict = 'eligible')
