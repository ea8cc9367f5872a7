SELECT u.country, count(*) AS carts, sum(c.total) AS value, avg(c.total) AS avg_value
FROM valid_carts c LEFT JOIN latest_users u ON u.id = c.userId
WHERE c.used GROUP BY u.country
