SELECT id AS voter_id, age, state, city, gender
FROM voters
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY age DESC NULLS LAST, state NULLS LAST, city NULLS LAST, gender NULLS LAST) = 1
