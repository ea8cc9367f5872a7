SELECT InvoiceNo, min(CustomerID) AS customer_id, min(Country) AS country, min(InvoiceDate) AS invoice_date,
  count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS quantity,
  sum(CASE WHEN UnitPrice IS NOT NULL THEN Quantity * UnitPrice END) AS amount,
  starts_with(InvoiceNo, 'C') AS is_cancellation
FROM good_sales GROUP BY InvoiceNo
