WITH v AS MATERIALIZED (SELECT *, row_number() OVER () AS occ FROM valid_carts WHERE used),
p AS (SELECT occ, unnest(json_extract(c, '$.products[*]')) AS p FROM v),
s AS (
  SELECT v.occ, any_value(v.id) AS cart_id, any_value(v.total) AS total, any_value(v.discountedTotal) AS discountedTotal,
    any_value(v.totalProducts) AS totalProducts, any_value(v.totalQuantity) AS totalQuantity,
    coalesce(sum(CAST(json_extract(p.p, '$.total') AS DOUBLE)), 0) AS lines_total,
    coalesce(sum(CAST(json_extract(p.p, '$.discountedTotal') AS DOUBLE)), 0) AS lines_discounted_total,
    count(p.p) AS lines,
    CAST(coalesce(sum(CAST(json_extract(p.p, '$.quantity') AS BIGINT)), 0) AS BIGINT) AS lines_quantity
  FROM v LEFT JOIN p USING (occ) GROUP BY v.occ
)
SELECT cart_id, total, lines_total, discountedTotal, lines_discounted_total, totalProducts, lines, totalQuantity, lines_quantity
FROM s
WHERE coalesce(abs(total - lines_total) > 0.005, false) OR coalesce(abs(discountedTotal - lines_discounted_total) > 0.005, false)
   OR coalesce(totalProducts <> lines, false) OR coalesce(totalQuantity <> lines_quantity, false)
