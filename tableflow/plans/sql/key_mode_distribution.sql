SELECT key, mode, count(*) AS n_rows, avg(popularity) AS avg_popularity FROM songs GROUP BY key, mode
