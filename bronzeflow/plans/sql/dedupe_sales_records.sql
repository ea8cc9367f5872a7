SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
  count(*) AS occurrences, min(record_id) AS first_record_id
FROM good_sales GROUP BY ALL
