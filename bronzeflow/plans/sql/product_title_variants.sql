WITH l AS (SELECT * FROM valid_cart_lines WHERE product_id IS NOT NULL)
SELECT product_id, list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)) AS titles,
  list_sort(list(DISTINCT price) FILTER (WHERE price IS NOT NULL)) AS prices
FROM l GROUP BY product_id
HAVING count(DISTINCT title) >= 2 OR count(DISTINCT price) >= 2
