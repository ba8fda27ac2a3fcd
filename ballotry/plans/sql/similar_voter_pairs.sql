WITH people AS (
    SELECT DISTINCT id, state, left(date_of_birth, 10) AS born,
        lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')) AS name
    FROM voters
    WHERE state <> '' AND date_of_birth <> ''
), pairs AS (
    SELECT a.id AS first_id, b.id AS second_id, string_split(a.name, '') AS x, string_split(b.name, '') AS y
    FROM people a
    JOIN people b ON a.state = b.state AND a.born = b.born AND a.id < b.id
), distances AS (
    -- DuckDB's levenshtein counts bytes, so each code point of a pair is first mapped to an ASCII character.
    SELECT first_id, second_id, levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN x], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN y], '')) AS distance
    FROM (SELECT *, list_sort(list_distinct(x || y)) AS letters FROM pairs)
)
SELECT first_id, second_id, CAST(min(distance) AS INTEGER) AS edits
FROM distances
WHERE distance <= 2
GROUP BY ALL
