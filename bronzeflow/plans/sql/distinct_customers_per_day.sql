SELECT CAST(InvoiceDate AS DATE) AS day, count(DISTINCT CustomerID) AS customers,
  count(DISTINCT CASE WHEN CustomerID IS NULL THEN InvoiceNo END) AS guest_invoices, count(DISTINCT InvoiceNo) AS invoices
FROM good_sales WHERE InvoiceDate IS NOT NULL GROUP BY 1
