WITH l AS (SELECT * FROM valid_cart_lines WHERE used AND product_id IS NOT NULL),
t AS (SELECT product_id, title, count(*) AS n FROM l WHERE title IS NOT NULL GROUP BY 1, 2),
best AS (SELECT product_id, arg_min(title, (-n, title)) AS title FROM t GROUP BY 1)
SELECT product_id, count(DISTINCT cart_id) AS carts, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
  sum(total) AS value, any_value(best.title) AS title
FROM l LEFT JOIN best USING (product_id) GROUP BY product_id
