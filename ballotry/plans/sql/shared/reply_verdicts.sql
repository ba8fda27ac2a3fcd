-- Whether the first person of each reply can stand as a candidate.
SELECT
    r.reply_id,
    r.run_date,
    p.id,
    CASE
        WHEN coalesce(json_type(person), 'NULL') = 'NULL' THEN 'no_person'
        WHEN coalesce(json_type(person, '$.dob.age'), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_age'
        WHEN TRY_CAST(person ->> '$.dob.age' AS DOUBLE) < 22 THEN 'too_young'
        WHEN id IS NULL OR full_name IS NULL THEN 'missing_required'
        WHEN regexp_full_match(date_of_birth, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}Z')
            AND try_strptime(left(date_of_birth, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN 'eligible'
        ELSE 'bad_birth_date'
    END AS verdict
FROM api_replies r
LEFT JOIN reply_persons p ON p.reply_id = r.reply_id AND p.person_index = 0
