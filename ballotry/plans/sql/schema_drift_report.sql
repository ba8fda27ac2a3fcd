WITH RECURSIVE fields (field_path, content, msg_time) AS (
    SELECT CAST(NULL AS VARCHAR), unnest(results), msg_time FROM message_documents
    UNION ALL
    SELECT concat_ws('.', field_path, unnest(json_keys(content))), unnest(json_extract(content, '$.*')), msg_time
    FROM fields
    WHERE json_type(content) = 'OBJECT'
), typed AS (
    SELECT
        field_path,
        msg_time,
        CASE coalesce(json_type(content), 'NULL')
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'number'
            WHEN 'NULL' THEN 'null'
            ELSE lower(json_type(content))
        END AS found,
        CASE
            WHEN field_path IN (
                'name', 'location', 'location.street', 'location.coordinates', 'location.timezone', 'login', 'dob',
                'registered', 'id', 'picture'
            ) THEN 'object'
            WHEN field_path IN (
                'location.street.number', 'location.postcode', 'dob.age', 'registered.age'
            ) THEN 'integer'
            WHEN field_path IN (
                'gender', 'name.title', 'name.first', 'name.last', 'location.street.name', 'location.city',
                'location.state', 'location.country', 'location.coordinates.latitude',
                'location.coordinates.longitude', 'location.timezone.offset', 'location.timezone.description',
                'email', 'login.uuid', 'login.username', 'login.password', 'login.salt', 'login.md5', 'login.sha1',
                'login.sha256', 'dob.date', 'registered.date', 'phone', 'cell', 'id.name', 'id.value',
                'picture.large', 'picture.medium', 'picture.thumbnail', 'nat'
            ) THEN 'string'
        END AS declared
    FROM fields
    WHERE field_path IS NOT NULL
)
SELECT
    field_path,
    found AS json_type,
    count(*) AS persons,
    min(msg_time) AS first_seen,
    max(msg_time) AS last_seen,
    CASE WHEN declared IS NULL THEN 'undeclared'
        WHEN found IN (declared, 'null') THEN 'ok' ELSE 'mistyped' END AS verdict
FROM typed
GROUP BY field_path, found, declared
