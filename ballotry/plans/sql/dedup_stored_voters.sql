WITH different_rows AS (SELECT *, count(*) AS n FROM voters GROUP BY ALL)
SELECT
    * EXCLUDE (n),
    CAST(sum(n) OVER (PARTITION BY id) AS BIGINT) AS copies,
    count(*) OVER (PARTITION BY id) AS versions
FROM different_rows
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY age DESC NULLS LAST, state, city, gender, first_name, last_name, full_name, date_of_birth,
        email, phone_number, street, country, national_id) = 1
