WITH s AS (SELECT InvoiceNo, count(*) AS lines FROM good_sales WHERE NOT starts_with(InvoiceNo, 'C') GROUP BY InvoiceNo)
SELECT lines, count(*) AS invoices FROM s GROUP BY lines
