SELECT CustomerID AS customer_id, list_sort(list(DISTINCT Country) FILTER (WHERE Country IS NOT NULL)) AS countries, count(*) AS lines
FROM good_sales WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
GROUP BY CustomerID HAVING count(DISTINCT Country) >= 2
