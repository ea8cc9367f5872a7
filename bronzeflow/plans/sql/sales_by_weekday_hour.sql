SELECT CAST(isodow(InvoiceDate) AS INT) AS weekday, CAST(hour(InvoiceDate) AS INT) AS hour, count(*) AS lines,
  count(DISTINCT InvoiceNo) AS invoices, sum(coalesce(Quantity * UnitPrice, 0)) AS revenue
FROM good_sales WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2
