-- Every message with its text and its array of persons, which is null if it has none.
SELECT *, CASE WHEN json_type(document, '$.results') = 'ARRAY'
    THEN json_extract(document, '$.results[*]') END AS results
FROM (
    SELECT *, decode(msg_value) AS text, CASE WHEN json_valid(text) THEN text END AS document
    FROM voter_messages
)
