WITH r AS (
  SELECT *, status_code = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
      AND coalesce(json_type(body, '$.carts') = 'ARRAY', false) AS usable
  FROM cart_responses
)
SELECT url, arg_max(response_id, (requested_at, response_id)) AS latest_id,
  arg_max(status_code, (requested_at, response_id)) AS latest_status,
  arg_max(response_id, (requested_at, response_id)) FILTER (WHERE usable) AS ok_id,
  arg_max(requested_at, (requested_at, response_id)) FILTER (WHERE usable) AS ok_at,
  count(*) AS attempts
FROM r GROUP BY url
