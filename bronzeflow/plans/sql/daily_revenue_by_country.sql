SELECT CAST(InvoiceDate AS DATE) AS day, Country, sum(coalesce(Quantity * UnitPrice, 0)) AS revenue,
  count(DISTINCT InvoiceNo) AS invoices, count(*) AS lines
FROM good_sales WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2
