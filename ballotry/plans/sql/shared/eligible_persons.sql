SELECT *
FROM message_persons
WHERE age > 18 AND id IS NOT NULL AND full_name IS NOT NULL
