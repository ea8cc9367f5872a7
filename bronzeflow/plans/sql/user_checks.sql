WITH d AS (
  SELECT doc_id, path, content,
    CASE WHEN NOT coalesce(json_valid(content), false) OR json_type(content) <> 'OBJECT' THEN 'json' END AS gate
  FROM user_documents
), ok AS (SELECT * FROM d WHERE gate IS NULL),
env AS (
  SELECT doc_id, 'users' AS field,
    CASE WHEN json_type(content, '$.users') IS NULL THEN 'missing' WHEN json_type(content, '$.users') = 'NULL' THEN 'null'
         WHEN json_type(content, '$.users') <> 'ARRAY' THEN 'type' END AS problem
  FROM ok
), u AS (
  SELECT doc_id, unnest(json_extract(content, '$.users[*]')) AS u FROM ok WHERE json_type(content, '$.users') = 'ARRAY'
), u_kind AS (
  SELECT doc_id, 'users' AS field,
    CASE WHEN json_type(u) = 'NULL' THEN 'null' WHEN json_type(u) <> 'OBJECT' THEN 'type' END AS problem FROM u
), u_obj AS (SELECT * FROM u WHERE json_type(u) = 'OBJECT'),
user_keys(key, container, allowed) AS (VALUES
  ('id', false, ['BIGINT', 'UBIGINT']), ('firstName', false, ['VARCHAR']), ('lastName', false, ['VARCHAR']),
  ('maidenName', false, ['VARCHAR']), ('age', false, ['BIGINT', 'UBIGINT']), ('gender', false, ['VARCHAR']),
  ('email', false, ['VARCHAR']), ('phone', false, ['VARCHAR']), ('username', false, ['VARCHAR']),
  ('birthDate', false, ['VARCHAR']), ('image', false, ['VARCHAR']), ('bloodGroup', false, ['VARCHAR']),
  ('height', false, ['BIGINT', 'UBIGINT', 'DOUBLE']), ('weight', false, ['BIGINT', 'UBIGINT', 'DOUBLE']),
  ('eyeColor', false, ['VARCHAR']), ('address', true, ['OBJECT'])
), u_fields AS (
  SELECT doc_id, 'users.' || k.key AS field,
    CASE WHEN json_type(u, '$.' || k.key) IS NULL THEN 'missing'
         WHEN json_type(u, '$.' || k.key) = 'NULL' THEN CASE WHEN k.container THEN 'null' END
         WHEN NOT list_contains(k.allowed, json_type(u, '$.' || k.key)) THEN 'type' END AS problem
  FROM u_obj, user_keys k
), a AS (SELECT doc_id, json_extract(u, '$.address') AS a FROM u_obj WHERE json_type(u, '$.address') = 'OBJECT'),
addr_keys(key, container, allowed) AS (VALUES
  ('address', false, ['VARCHAR']), ('city', false, ['VARCHAR']), ('state', false, ['VARCHAR']),
  ('stateCode', false, ['VARCHAR']), ('postalCode', false, ['VARCHAR']), ('coordinates', true, ['OBJECT']),
  ('country', false, ['VARCHAR'])
), a_fields AS (
  SELECT doc_id, 'users.address.' || k.key AS field,
    CASE WHEN json_type(a, '$.' || k.key) IS NULL THEN 'missing'
         WHEN json_type(a, '$.' || k.key) = 'NULL' THEN CASE WHEN k.container THEN 'null' END
         WHEN NOT list_contains(k.allowed, json_type(a, '$.' || k.key)) THEN 'type' END AS problem
  FROM a, addr_keys k
), co AS (SELECT doc_id, json_extract(a, '$.coordinates') AS co FROM a WHERE json_type(a, '$.coordinates') = 'OBJECT'),
co_fields AS (
  SELECT doc_id, 'users.address.coordinates.' || k.key AS field,
    CASE WHEN json_type(co, '$.' || k.key) IS NULL THEN 'missing'
         WHEN json_type(co, '$.' || k.key) = 'NULL' THEN NULL
         WHEN json_type(co, '$.' || k.key) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type' END AS problem
  FROM co, (VALUES ('lat'), ('lng')) k(key)
), found AS (
  SELECT doc_id, gate AS problem, NULL AS field FROM d WHERE gate IS NOT NULL
  UNION ALL SELECT doc_id, problem, field FROM env
  UNION ALL SELECT doc_id, problem, field FROM u_kind
  UNION ALL SELECT doc_id, problem, field FROM u_fields
  UNION ALL SELECT doc_id, problem, field FROM a_fields
  UNION ALL SELECT doc_id, problem, field FROM co_fields
)
SELECT DISTINCT d.doc_id, d.path, f.problem, f.field FROM found f JOIN d USING (doc_id) WHERE f.problem IS NOT NULL
