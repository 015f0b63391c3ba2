SELECT 'songs_of_year' AS query_name, (SELECT count(*) FROM songs WHERE year = 2000) AS n_rows
UNION ALL SELECT 'explicit_means', CAST(1 AS BIGINT)
UNION ALL SELECT 'popular_songs_sorted', (SELECT count(*) FROM songs WHERE popularity > 75)
UNION ALL SELECT 'genre_song_count', (SELECT count(DISTINCT coalesce(genre, chr(0) || 'null')) FROM songs)
UNION ALL SELECT 'genre_avg_popularity', (SELECT count(DISTINCT coalesce(genre, chr(0) || 'null')) FROM songs)
