WITH u AS (SELECT userId, count(*) AS carts, sum(total) AS value FROM valid_carts WHERE used AND userId IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY carts DESC, userId) AS INT) AS rank, * FROM u)
SELECT rank, userId, carts, value FROM r WHERE rank <= 10
