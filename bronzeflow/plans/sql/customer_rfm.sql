WITH s AS (SELECT * FROM good_sales WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL),
ref AS (SELECT CAST(max(InvoiceDate) AS DATE) + 1 AS d FROM s)
SELECT CustomerID AS customer_id,
  max(CASE WHEN NOT starts_with(InvoiceNo, 'C') THEN InvoiceDate END) AS last_purchase,
  CAST(date_diff('day', CAST(max(CASE WHEN NOT starts_with(InvoiceNo, 'C') THEN InvoiceDate END) AS DATE), (SELECT d FROM ref)) AS INT) AS recency_days,
  count(DISTINCT CASE WHEN NOT starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS frequency,
  sum(coalesce(Quantity * UnitPrice, 0)) AS monetary
FROM s GROUP BY CustomerID
