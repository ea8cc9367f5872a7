WITH b AS (SELECT DISTINCT InvoiceNo, StockCode FROM good_sales WHERE NOT starts_with(InvoiceNo, 'C') AND StockCode IS NOT NULL),
n AS (SELECT count(DISTINCT InvoiceNo) AS n FROM good_sales WHERE NOT starts_with(InvoiceNo, 'C'))
SELECT a.StockCode AS item_a, b.StockCode AS item_b, count(*) AS baskets, count(*) / any_value(n.n) AS support
FROM b a JOIN b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode, n
GROUP BY 1, 2 HAVING count(*) >= 10
