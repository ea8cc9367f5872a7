SELECT Country, count(*) AS lines, count(*) FILTER (WHERE CustomerID IS NULL) AS guest_lines,
  count(*) FILTER (WHERE CustomerID IS NULL) / count(*) AS guest_line_share,
  coalesce(sum(coalesce(Quantity * UnitPrice, 0)) FILTER (WHERE CustomerID IS NULL), 0) AS guest_revenue
FROM good_sales GROUP BY Country
