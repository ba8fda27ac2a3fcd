SELECT *, CASE WHEN json_type(document, '$.results') = 'ARRAY'
    THEN json_extract(document, '$.results[*]') END AS results
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_replies)
