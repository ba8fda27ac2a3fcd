WITH texts AS (
    SELECT *, '(?s)("(?:password|salt|md5|sha1|sha256)"\s*:\s*)"(?:[^"\\]|\\.)*(?:"|\\?$)' AS credential
    FROM voter_messages
)
SELECT
    partition_id, msg_offset, msg_time,
    regexp_replace(decode(msg_value), credential, '\1"***"', 'g') AS clean_text,
    CAST(coalesce(len(regexp_extract_all(decode(msg_value), credential)), 0) AS INTEGER) AS redactions
FROM texts
