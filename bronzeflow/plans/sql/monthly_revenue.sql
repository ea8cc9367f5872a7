SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month,
  coalesce(sum(coalesce(Quantity * UnitPrice, 0)) FILTER (WHERE Quantity > 0), 0) AS gross,
  coalesce(sum(coalesce(Quantity * UnitPrice, 0)) FILTER (WHERE Quantity < 0), 0) AS cancelled,
  sum(coalesce(Quantity * UnitPrice, 0)) AS net, count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT CustomerID) AS customers
FROM good_sales WHERE InvoiceDate IS NOT NULL GROUP BY 1
