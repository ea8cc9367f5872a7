WITH d AS (
  SELECT doc_id, path, modified_at, content FROM user_documents WHERE doc_id NOT IN (SELECT doc_id FROM user_checks)
), u AS (
  SELECT doc_id, modified_at, unnest(json_extract(content, '$.users[*]')) AS u,
    unnest(range(CAST(json_array_length(content, '$.users') AS BIGINT))) AS pos
  FROM d
)
SELECT doc_id, modified_at, pos,
  CAST(json_extract(u, '$.id') AS BIGINT) AS id, json_extract_string(u, '$.firstName') AS firstName,
  json_extract_string(u, '$.lastName') AS lastName, json_extract_string(u, '$.maidenName') AS maidenName,
  CAST(json_extract(u, '$.age') AS BIGINT) AS age, json_extract_string(u, '$.gender') AS gender,
  json_extract_string(u, '$.email') AS email, json_extract_string(u, '$.phone') AS phone,
  json_extract_string(u, '$.username') AS username, json_extract_string(u, '$.birthDate') AS birthDate,
  json_extract_string(u, '$.image') AS image, json_extract_string(u, '$.bloodGroup') AS bloodGroup,
  CAST(json_extract(u, '$.height') AS DOUBLE) AS height, CAST(json_extract(u, '$.weight') AS DOUBLE) AS weight,
  json_extract_string(u, '$.eyeColor') AS eyeColor,
  json_extract_string(u, '$.address.address') AS address, json_extract_string(u, '$.address.city') AS city,
  json_extract_string(u, '$.address.state') AS state, json_extract_string(u, '$.address.stateCode') AS stateCode,
  json_extract_string(u, '$.address.postalCode') AS postalCode,
  CAST(json_extract(u, '$.address.coordinates.lat') AS DOUBLE) AS latitude,
  CAST(json_extract(u, '$.address.coordinates.lng') AS DOUBLE) AS longitude,
  json_extract_string(u, '$.address.country') AS country
FROM u
