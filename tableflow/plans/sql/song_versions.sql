WITH d AS (
  SELECT artist, song, duration_ms, explicit, year, popularity, danceability, energy, key, loudness, mode,
         speechiness, acousticness, instrumentalness, liveness, valence, tempo, genre, count(*) AS copies
  FROM songs WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL)
SELECT lower(trim(nfc_normalize(artist))) AS artist_key, lower(trim(nfc_normalize(song))) AS title_key,
       CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions, min(year) AS first_year, max(year) AS last_year,
       max(popularity) AS max_popularity
FROM d GROUP BY 1, 2
