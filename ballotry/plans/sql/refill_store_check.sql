WITH refilled AS (
    SELECT * REPLACE (first_name || ' ' || last_name AS full_name, coalesce(street, '') AS street)
    FROM voters
    WHERE age > 18
), sides AS (
    SELECT id, 'source' AS side FROM voters
    UNION ALL SELECT id, 'copy' FROM refilled
    UNION ALL SELECT id, 'missing' FROM (SELECT * FROM voters EXCEPT ALL SELECT * FROM refilled)
    UNION ALL SELECT id, 'extra' FROM (SELECT * FROM refilled EXCEPT ALL SELECT * FROM voters)
)
SELECT
    id,
    count(*) FILTER (side = 'source') AS source_rows,
    count(*) FILTER (side = 'copy') AS copy_rows,
    count(*) FILTER (side = 'missing') AS missing_rows,
    count(*) FILTER (side = 'extra') AS extra_rows,
    CASE WHEN copy_rows = 0 THEN 'absent' WHEN extra_rows = 0 THEN 'fewer_rows' ELSE 'altered' END AS finding
FROM sides
GROUP BY id
HAVING missing_rows > 0
