WITH s AS (
  SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, StockCode,
    sum(coalesce(Quantity * UnitPrice, 0)) AS revenue, CAST(sum(Quantity) AS BIGINT) AS quantity
  FROM good_sales WHERE InvoiceDate IS NOT NULL AND StockCode IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, StockCode) AS INT) AS rank FROM s)
SELECT month, rank, StockCode, revenue, quantity FROM r WHERE rank <= 10
