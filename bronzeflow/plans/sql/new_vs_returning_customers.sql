WITH p AS (
  SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month
  FROM good_sales WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL AND NOT starts_with(InvoiceNo, 'C')
), f AS (SELECT CustomerID, min(month) AS first_month FROM p GROUP BY CustomerID)
SELECT month, count(*) FILTER (WHERE month = first_month) AS new, count(*) FILTER (WHERE month > first_month) AS returning
FROM p JOIN f USING (CustomerID) GROUP BY month
