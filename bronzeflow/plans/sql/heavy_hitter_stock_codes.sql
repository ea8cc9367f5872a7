SELECT StockCode, count(*) AS lines FROM good_sales WHERE StockCode IS NOT NULL GROUP BY StockCode
HAVING count(*) >= 0.001 * (SELECT count(*) FROM good_sales)
