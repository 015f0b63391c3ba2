SELECT artist, song, duration_ms, explicit, year, popularity, danceability, energy, key, loudness, mode,
       speechiness, acousticness, instrumentalness, liveness, valence, tempo, genre, count(*) AS n_copies
FROM songs GROUP BY ALL
