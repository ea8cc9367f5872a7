WITH c AS (
  SELECT StockCode, Description, count(*) AS n FROM good_sales WHERE StockCode IS NOT NULL GROUP BY 1, 2
)
SELECT StockCode, count(Description) AS variants,
  CASE WHEN count(Description) > 0 THEN list(Description ORDER BY n DESC, Description) FILTER (WHERE Description IS NOT NULL)[1] END AS top_description,
  coalesce(list(Description ORDER BY n DESC, Description) FILTER (WHERE Description IS NOT NULL), []) AS descriptions,
  coalesce(sum(n) FILTER (WHERE Description IS NULL), 0) AS null_lines
FROM c GROUP BY StockCode
