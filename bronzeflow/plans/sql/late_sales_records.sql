SELECT record_id, file_name, InvoiceNo, InvoiceDate, landed_at,
  epoch_us(landed_at - InvoiceDate) / 3600000000.0 AS lateness_hours
FROM good_sales
WHERE InvoiceDate IS NOT NULL AND epoch_us(landed_at - InvoiceDate) / 3600000000.0 > 48
