WITH p AS (
  SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month
  FROM good_sales WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL AND NOT starts_with(InvoiceNo, 'C')
), f AS (SELECT CustomerID, min(month) AS cohort FROM p GROUP BY CustomerID),
sz AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT f.cohort, CAST(date_diff('month', f.cohort, p.month) AS INT) AS month_offset, count(*) AS active,
  any_value(sz.cohort_size) AS cohort_size, count(*) / any_value(sz.cohort_size) AS retention
FROM p JOIN f USING (CustomerID) JOIN sz USING (cohort)
GROUP BY 1, 2
