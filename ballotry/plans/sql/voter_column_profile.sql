WITH frequencies AS (
    SELECT column_name, cell, count(*) AS n
    FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM voters) ON COLUMNS(*) INTO NAME column_name VALUE cell)
    GROUP BY ALL
)
SELECT
    column_name,
    CAST((SELECT count(*) FROM voters) - coalesce(sum(n), 0) AS BIGINT) AS null_rows,
    coalesce(max(n) FILTER (cell = ''), 0) AS empty_rows,
    count(cell) AS distinct_values,
    CAST(max(length(cell)) AS INTEGER) AS max_length,
    first(cell ORDER BY n DESC, cell) AS top_value,
    coalesce(max(n), 0) AS top_rows
FROM (SELECT column_name FROM information_schema.columns WHERE table_name = 'voters')
LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
