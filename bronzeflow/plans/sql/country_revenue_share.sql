WITH c AS (
  SELECT Country, sum(coalesce(Quantity * UnitPrice, 0)) AS revenue, count(DISTINCT CustomerID) AS customers,
    count(DISTINCT InvoiceNo) AS invoices
  FROM good_sales GROUP BY Country
)
SELECT Country, revenue, CASE WHEN sum(revenue) OVER () <> 0 THEN revenue / sum(revenue) OVER () END AS share, customers, invoices FROM c
