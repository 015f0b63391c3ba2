SELECT genre, count(*) AS song_count FROM songs GROUP BY genre
