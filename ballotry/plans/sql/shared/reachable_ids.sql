-- Each voter_id with every id (here) that chains of shared contacts lead to, itself included.
WITH RECURSIVE contacts AS (
    SELECT id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM voters
    UNION
    SELECT id, 'phone', regexp_replace(phone_number, '[^0-9]', '', 'g') FROM voters
), personal AS (
    SELECT * FROM contacts WHERE contact <> '' QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20
), links AS (
    SELECT DISTINCT a.id AS here, b.id AS there FROM personal a JOIN personal b USING (kind, contact) WHERE a.id <> b.id
), reach (voter_id, here) AS (
    SELECT DISTINCT id, id FROM voters
    UNION
    SELECT voter_id, there FROM reach JOIN links USING (here)
)
SELECT * FROM reach
