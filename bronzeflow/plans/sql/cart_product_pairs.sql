WITH b AS (SELECT DISTINCT cart_id, product_id FROM valid_cart_lines WHERE used AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS carts
FROM b a JOIN b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
