WITH s AS (
  SELECT StockCode, UnitPrice, min(InvoiceDate) AS first_seen, max(InvoiceDate) AS last_seen, count(*) AS lines
  FROM good_sales WHERE StockCode IS NOT NULL AND UnitPrice IS NOT NULL AND InvoiceDate IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY StockCode ORDER BY first_seen, UnitPrice) AS INT) AS price_rank FROM s
