WITH s AS (
  SELECT StockCode,
    CAST(coalesce(sum(Quantity) FILTER (WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0), 0) AS BIGINT) AS sold,
    CAST(coalesce(sum(-Quantity) FILTER (WHERE starts_with(InvoiceNo, 'C') AND Quantity < 0), 0) AS BIGINT) AS returned
  FROM good_sales WHERE StockCode IS NOT NULL GROUP BY StockCode
)
SELECT StockCode, sold, returned, CASE WHEN sold <> 0 THEN returned / sold END AS return_rate FROM s
