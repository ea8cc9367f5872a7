WITH known AS (
  SELECT DISTINCT CAST(json_extract(u, '$.id') AS BIGINT) AS id FROM (
    SELECT unnest(json_extract(content, '$.users[*]')) AS u FROM user_documents
    WHERE coalesce(json_valid(content), false) AND json_type(content) = 'OBJECT' AND json_type(content, '$.users') = 'ARRAY'
  ) WHERE json_type(u, '$.id') IN ('BIGINT', 'UBIGINT')
)
SELECT id AS cart_id, userId FROM valid_carts WHERE used AND userId IS NOT NULL AND userId NOT IN (SELECT id FROM known WHERE id IS NOT NULL)
