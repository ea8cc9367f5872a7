WITH d AS (
  SELECT CAST(InvoiceDate AS DATE) AS day, sum(coalesce(Quantity * UnitPrice, 0)) AS revenue
  FROM good_sales WHERE InvoiceDate IS NOT NULL GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d
), f AS (SELECT cal.day, coalesce(d.revenue, 0) AS revenue FROM cal LEFT JOIN d USING (day))
SELECT day, revenue, sum(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7d FROM f
