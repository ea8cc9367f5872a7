SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
  CAST(date_trunc('month', InvoiceDate) AS DATE) AS invoice_month
FROM good_sales
