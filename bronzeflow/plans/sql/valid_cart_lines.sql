WITH p AS (SELECT response_id, used, id AS cart_id, userId, unnest(json_extract(c, '$.products[*]')) AS p FROM valid_carts)
SELECT response_id, used, cart_id, userId,
  CAST(json_extract(p, '$.id') AS BIGINT) AS product_id, json_extract_string(p, '$.title') AS title,
  CAST(json_extract(p, '$.price') AS DOUBLE) AS price, CAST(json_extract(p, '$.quantity') AS BIGINT) AS quantity,
  CAST(json_extract(p, '$.total') AS DOUBLE) AS total, CAST(json_extract(p, '$.discountPercentage') AS DOUBLE) AS discountPercentage,
  CAST(json_extract(p, '$.discountedTotal') AS DOUBLE) AS discountedTotal
FROM p
