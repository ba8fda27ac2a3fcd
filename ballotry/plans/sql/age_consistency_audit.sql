WITH births AS (
    SELECT *, TRY_CAST(regexp_extract(date_of_birth, '^\d{4}-\d\d-\d\d') AS DATE) AS born
    FROM message_persons
    WHERE age IS NOT NULL
), ages AS (
    SELECT
        partition_id, msg_offset, person_index, id AS voter_id, age AS stated_age,
        CAST(year(msg_time) - year(born) AS INTEGER)
            - CAST(strftime(msg_time, '%m-%d') < strftime(born, '%m-%d') AS INTEGER) AS computed_age
    FROM births
)
SELECT
    *,
    CASE
        WHEN computed_age IS NULL THEN 'no_birth_date'
        WHEN stated_age > 18 AND computed_age <= 18 THEN 'wrongly_admitted'
        WHEN stated_age <= 18 AND computed_age > 18 THEN 'wrongly_refused'
        ELSE 'differs'
    END AS finding
FROM ages
WHERE computed_age IS DISTINCT FROM stated_age
