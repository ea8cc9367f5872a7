WITH d AS (
  SELECT DISTINCT CustomerID, CAST(InvoiceDate AS DATE) AS day
  FROM good_sales WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL AND NOT starts_with(InvoiceNo, 'C')
), g AS (SELECT CustomerID, date_diff('day', lag(day) OVER (PARTITION BY CustomerID ORDER BY day), day) AS gap FROM d)
SELECT CustomerID AS customer_id, count(*) AS purchase_days, avg(gap) AS avg_gap_days, CAST(max(gap) AS INT) AS max_gap_days
FROM g GROUP BY CustomerID
