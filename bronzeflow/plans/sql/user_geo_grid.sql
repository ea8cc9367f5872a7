SELECT CAST(floor(latitude) AS INT) AS lat_cell, CAST(floor(longitude) AS INT) AS lng_cell, count(*) AS users
FROM latest_users WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
