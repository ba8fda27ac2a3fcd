SELECT * EXCLUDE (status, person), id IS NOT NULL AND full_name IS NOT NULL AS storable
FROM reply_persons
WHERE status = 200 AND age > 18
