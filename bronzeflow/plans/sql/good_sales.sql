SELECT record_id, file_name, record_no, landed_at,
  c_InvoiceNo AS InvoiceNo, c_StockCode AS StockCode, c_Description AS Description, c_Quantity AS Quantity,
  c_InvoiceDate AS InvoiceDate, c_UnitPrice AS UnitPrice, c_CustomerID AS CustomerID, c_Country AS Country,
  InvoiceNo AS raw_InvoiceNo
FROM sales_converted
WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Description IS NOT NULL AND Quantity IS NOT NULL
  AND InvoiceDate IS NOT NULL AND UnitPrice IS NOT NULL AND CustomerID IS NOT NULL AND Country IS NOT NULL
  AND c_Quantity IS NOT NULL
  AND (n_InvoiceDate IS NULL OR c_InvoiceDate IS NOT NULL)
  AND (n_UnitPrice IS NULL OR c_UnitPrice IS NOT NULL)
  AND (n_CustomerID IS NULL OR c_CustomerID IS NOT NULL)
