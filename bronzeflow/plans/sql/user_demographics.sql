SELECT gender, CAST(floor(age / 10) * 10 AS BIGINT) AS age_band, count(*) AS users, avg(height) AS avg_height,
  avg(weight) AS avg_weight
FROM latest_users GROUP BY 1, 2
