WITH s AS (
  SELECT Country, CustomerID AS customer_id, sum(coalesce(Quantity * UnitPrice, 0)) AS net_spend
  FROM good_sales WHERE CustomerID IS NOT NULL AND Country IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Country ORDER BY net_spend DESC, customer_id) AS INT) AS rank FROM s)
SELECT Country, rank, customer_id, net_spend FROM r WHERE rank <= 5
