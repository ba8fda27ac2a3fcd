WITH births AS (
    SELECT * EXCLUDE (age), TRY_CAST(regexp_extract(date_of_birth, '^\d{4}-\d\d-\d\d') AS DATE) AS born
    FROM message_persons
    WHERE age IS NULL AND id IS NOT NULL AND full_name IS NOT NULL
), ages AS (
    SELECT
        *,
        CAST(year(msg_time) - year(born) AS INTEGER)
            - CAST(strftime(msg_time, '%m-%d') < strftime(born, '%m-%d') AS INTEGER) AS age
    FROM births
)
SELECT
    partition_id, msg_offset, person_index, id AS voter_id, candidate_id,
    date_trunc('second', msg_time) AS voting_time, full_name, date_of_birth, age
FROM ages
JOIN roster ON number = CAST('0x' || left(md5('42:' || id), 8) AS BIGINT) % (SELECT count(*) FROM roster)
WHERE age BETWEEN 19 AND 120
