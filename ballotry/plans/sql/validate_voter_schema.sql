WITH checked AS (
    SELECT id, concat_ws(',',
        CASE WHEN id IS NULL THEN 'id' END,
        CASE WHEN first_name IS NULL THEN 'first_name' END,
        CASE WHEN last_name IS NULL THEN 'last_name' END,
        CASE WHEN full_name IS NULL THEN 'full_name' END,
        CASE WHEN date_of_birth IS NULL THEN 'date_of_birth' END,
        CASE WHEN gender IS NULL THEN 'gender' END,
        CASE WHEN age IS NULL THEN 'age' END,
        CASE WHEN email IS NULL THEN 'email' END,
        CASE WHEN phone_number IS NULL THEN 'phone_number' END,
        CASE WHEN street IS NULL THEN 'street' END,
        CASE WHEN city IS NULL THEN 'city' END,
        CASE WHEN state IS NULL THEN 'state' END,
        CASE WHEN country IS NULL THEN 'country' END,
        CASE WHEN national_id IS NULL THEN 'national_id' END) AS null_columns
    FROM voters
)
SELECT null_columns, null_columns = '' AS passed, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM checked
GROUP BY null_columns
