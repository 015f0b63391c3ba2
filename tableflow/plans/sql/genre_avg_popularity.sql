SELECT genre, avg(popularity) AS avg_popularity FROM songs GROUP BY genre
