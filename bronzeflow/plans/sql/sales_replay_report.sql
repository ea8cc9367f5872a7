WITH g AS (
  SELECT *, first_value(record_id) OVER w AS original_record_id, first_value(file_name) OVER w AS original_file_name
  FROM retail_records
  WINDOW w AS (PARTITION BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
               ORDER BY landed_at, file_name, record_no, record_id)
)
SELECT record_id, file_name, original_record_id, original_file_name FROM g
WHERE record_id <> original_record_id AND file_name <> original_file_name
