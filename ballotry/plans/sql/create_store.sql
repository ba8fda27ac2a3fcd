WITH filled AS (
    UNPIVOT (SELECT 'candidates' AS table_name, count(*) AS stored_rows, count(COLUMNS(*)) FROM candidates)
    ON COLUMNS(* EXCLUDE (table_name, stored_rows)) INTO NAME column_name VALUE filled_rows
    UNION ALL
    UNPIVOT (SELECT 'voters' AS table_name, count(*) AS stored_rows, count(COLUMNS(*)) FROM voters)
    ON COLUMNS(* EXCLUDE (table_name, stored_rows)) INTO NAME column_name VALUE filled_rows
    UNION ALL
    UNPIVOT (SELECT 'votes' AS table_name, count(*) AS stored_rows, count(COLUMNS(*)) FROM votes)
    ON COLUMNS(* EXCLUDE (table_name, stored_rows)) INTO NAME column_name VALUE filled_rows
)
SELECT
    table_name,
    column_name,
    CAST(ordinal_position AS INTEGER) AS ordinal,
    CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'timestamp' END AS data_type,
    column_name IN ('id', 'first_name', 'last_name') AS required,
    CASE WHEN column_name IN ('id', 'voter_id') THEN 1 WHEN column_name = 'candidate_id' THEN 2 END AS key_ordinal,
    stored_rows,
    filled_rows
FROM filled
JOIN information_schema.columns c USING (table_name, column_name)
