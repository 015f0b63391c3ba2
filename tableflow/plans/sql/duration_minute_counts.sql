SELECT CAST(floor(duration_ms / 60000) AS INTEGER) AS minute, count(*) AS n_rows, avg(popularity) AS avg_popularity
FROM songs GROUP BY 1
