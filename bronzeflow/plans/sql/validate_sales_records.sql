WITH p AS (
  SELECT record_id, file_name, record_no, f.field, f.problem, f.value
  FROM sales_converted,
  LATERAL (VALUES
    ('InvoiceNo', CASE WHEN InvoiceNo IS NULL THEN 'short' END, NULL),
    ('StockCode', CASE WHEN StockCode IS NULL THEN 'short' END, NULL),
    ('Description', CASE WHEN Description IS NULL THEN 'short' END, NULL),
    ('Quantity', CASE WHEN Quantity IS NULL THEN 'short' WHEN n_Quantity IS NULL THEN 'required'
                      WHEN c_Quantity IS NULL THEN 'number' END, Quantity),
    ('InvoiceDate', CASE WHEN InvoiceDate IS NULL THEN 'short'
                         WHEN n_InvoiceDate IS NOT NULL AND c_InvoiceDate IS NULL THEN 'date' END, InvoiceDate),
    ('UnitPrice', CASE WHEN UnitPrice IS NULL THEN 'short'
                       WHEN n_UnitPrice IS NOT NULL AND c_UnitPrice IS NULL THEN 'number' END, UnitPrice),
    ('CustomerID', CASE WHEN CustomerID IS NULL THEN 'short'
                        WHEN n_CustomerID IS NOT NULL AND c_CustomerID IS NULL THEN 'number' END, CustomerID),
    ('Country', CASE WHEN Country IS NULL THEN 'short' END, NULL)
  ) f(field, problem, value)
)
SELECT record_id, file_name, record_no, field, problem, CASE WHEN problem = 'short' THEN NULL ELSE value END AS value
FROM p WHERE problem IS NOT NULL
