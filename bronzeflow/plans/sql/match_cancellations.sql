WITH c AS (SELECT * FROM good_sales WHERE starts_with(InvoiceNo, 'C')),
p AS (SELECT * FROM good_sales WHERE NOT starts_with(InvoiceNo, 'C')),
m AS (
  SELECT c.record_id, p.record_id AS matched_record_id, p.InvoiceNo AS matched_invoice, p.InvoiceDate AS matched_date,
    row_number() OVER (PARTITION BY c.record_id ORDER BY p.InvoiceDate DESC, p.InvoiceNo DESC, p.record_id) AS k
  FROM c JOIN p ON p.CustomerID = c.CustomerID AND p.StockCode = c.StockCode AND p.InvoiceDate <= c.InvoiceDate
)
SELECT c.record_id, c.InvoiceNo, c.StockCode, c.CustomerID, c.Quantity, m.matched_record_id, m.matched_invoice, m.matched_date
FROM c LEFT JOIN m ON m.record_id = c.record_id AND m.k = 1
