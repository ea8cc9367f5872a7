WITH r AS (
  SELECT response_id, requested_at, body,
    row_number() OVER (PARTITION BY url ORDER BY requested_at DESC, response_id DESC) = 1 AS used
  FROM cart_responses
  WHERE response_id NOT IN (SELECT response_id FROM cart_checks)
), c AS (
  SELECT response_id, requested_at, used, unnest(json_extract(body, '$.carts[*]')) AS c FROM r
)
SELECT response_id, requested_at, used, c,
  CAST(json_extract(c, '$.id') AS BIGINT) AS id, CAST(json_extract(c, '$.userId') AS BIGINT) AS userId,
  CAST(json_extract(c, '$.total') AS DOUBLE) AS total, CAST(json_extract(c, '$.discountedTotal') AS DOUBLE) AS discountedTotal,
  CAST(json_extract(c, '$.totalProducts') AS BIGINT) AS totalProducts, CAST(json_extract(c, '$.totalQuantity') AS BIGINT) AS totalQuantity
FROM c
