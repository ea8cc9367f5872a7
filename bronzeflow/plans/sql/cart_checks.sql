WITH r AS (
  SELECT response_id, url, status_code, body,
    row_number() OVER (PARTITION BY url ORDER BY requested_at DESC, response_id DESC) = 1 AS used,
    CASE WHEN status_code <> 200 THEN 'status'
         WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'json' END AS gate
  FROM cart_responses
), ok AS (SELECT * FROM r WHERE gate IS NULL),
env AS (
  SELECT response_id, 'carts' AS field,
    CASE WHEN json_type(body, '$.carts') IS NULL THEN 'missing' WHEN json_type(body, '$.carts') = 'NULL' THEN 'null'
         WHEN json_type(body, '$.carts') <> 'ARRAY' THEN 'type' END AS problem
  FROM ok
), cart AS (
  SELECT response_id, unnest(json_extract(body, '$.carts[*]')) AS c FROM ok WHERE json_type(body, '$.carts') = 'ARRAY'
), cart_kind AS (
  SELECT response_id, 'carts' AS field,
    CASE WHEN json_type(c) = 'NULL' THEN 'null' WHEN json_type(c) <> 'OBJECT' THEN 'type' END AS problem
  FROM cart
), cart_obj AS (SELECT * FROM cart WHERE json_type(c) = 'OBJECT'),
cart_keys(key, container, allowed) AS (VALUES
  ('id', false, ['BIGINT', 'UBIGINT']), ('userId', false, ['BIGINT', 'UBIGINT']),
  ('total', false, ['BIGINT', 'UBIGINT', 'DOUBLE']), ('discountedTotal', false, ['BIGINT', 'UBIGINT', 'DOUBLE']),
  ('totalProducts', false, ['BIGINT', 'UBIGINT']), ('totalQuantity', false, ['BIGINT', 'UBIGINT']),
  ('products', true, ['ARRAY'])
), cart_fields AS (
  SELECT response_id, 'carts.' || k.key AS field,
    CASE WHEN json_type(c, '$.' || k.key) IS NULL THEN 'missing'
         WHEN json_type(c, '$.' || k.key) = 'NULL' THEN CASE WHEN k.container THEN 'null' END
         WHEN NOT list_contains(k.allowed, json_type(c, '$.' || k.key)) THEN 'type' END AS problem
  FROM cart_obj, cart_keys k
), prod AS (
  SELECT response_id, unnest(json_extract(c, '$.products[*]')) AS p FROM cart_obj WHERE json_type(c, '$.products') = 'ARRAY'
), prod_kind AS (
  SELECT response_id, 'carts.products' AS field,
    CASE WHEN json_type(p) = 'NULL' THEN 'null' WHEN json_type(p) <> 'OBJECT' THEN 'type' END AS problem
  FROM prod
), prod_keys(key, allowed) AS (VALUES
  ('id', ['BIGINT', 'UBIGINT']), ('title', ['VARCHAR']), ('price', ['BIGINT', 'UBIGINT', 'DOUBLE']),
  ('quantity', ['BIGINT', 'UBIGINT']), ('total', ['BIGINT', 'UBIGINT', 'DOUBLE']),
  ('discountPercentage', ['BIGINT', 'UBIGINT', 'DOUBLE']), ('discountedTotal', ['BIGINT', 'UBIGINT', 'DOUBLE'])
), prod_fields AS (
  SELECT response_id, 'carts.products.' || k.key AS field,
    CASE WHEN json_type(p, '$.' || k.key) IS NULL THEN 'missing'
         WHEN json_type(p, '$.' || k.key) = 'NULL' THEN NULL
         WHEN NOT list_contains(k.allowed, json_type(p, '$.' || k.key)) THEN 'type' END AS problem
  FROM prod, prod_keys k WHERE json_type(p) = 'OBJECT'
), found AS (
  SELECT response_id, gate AS problem, NULL AS field FROM r WHERE gate IS NOT NULL
  UNION ALL SELECT response_id, problem, field FROM env
  UNION ALL SELECT response_id, problem, field FROM cart_kind
  UNION ALL SELECT response_id, problem, field FROM cart_fields
  UNION ALL SELECT response_id, problem, field FROM prod_kind
  UNION ALL SELECT response_id, problem, field FROM prod_fields
)
SELECT DISTINCT r.response_id, r.url, r.used, f.problem, f.field
FROM found f JOIN r USING (response_id) WHERE f.problem IS NOT NULL
