SELECT country, state, count(*) AS users FROM latest_users GROUP BY 1, 2
