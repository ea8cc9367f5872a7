SELECT product_id, avg(discountPercentage) AS avg_discount, min(discountPercentage) AS min_discount,
  max(discountPercentage) AS max_discount,
  coalesce(sum(total - discountedTotal) FILTER (WHERE total IS NOT NULL AND discountedTotal IS NOT NULL), 0) AS saved
FROM valid_cart_lines WHERE used AND product_id IS NOT NULL GROUP BY product_id
