WITH v AS (
  SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS idx
  FROM songs WHERE genre IS NOT NULL AND genre <> '' GROUP BY genre),
k AS (SELECT count(*) AS k FROM v),
z AS (
  SELECT artist, song, explicit,
         coalesce(year, 0) AS year, coalesce(popularity, 0) AS popularity,
         CASE WHEN danceability IS NULL OR isnan(danceability) THEN 0 ELSE danceability END AS danceability,
         CASE WHEN energy IS NULL OR isnan(energy) THEN 0 ELSE energy END AS energy,
         coalesce(key, 0) AS key,
         CASE WHEN loudness IS NULL OR isnan(loudness) THEN 0 ELSE loudness END AS loudness,
         coalesce(mode, 0) AS mode,
         CASE WHEN speechiness IS NULL OR isnan(speechiness) THEN 0 ELSE speechiness END AS speechiness,
         CASE WHEN acousticness IS NULL OR isnan(acousticness) THEN 0 ELSE acousticness END AS acousticness,
         CASE WHEN instrumentalness IS NULL OR isnan(instrumentalness) THEN 0 ELSE instrumentalness END AS instrumentalness,
         CASE WHEN liveness IS NULL OR isnan(liveness) THEN 0 ELSE liveness END AS liveness,
         CASE WHEN valence IS NULL OR isnan(valence) THEN 0 ELSE valence END AS valence,
         CASE WHEN tempo IS NULL OR isnan(tempo) THEN 0 ELSE tempo END AS tempo,
         CAST(coalesce(duration_ms, 0) AS DOUBLE) / 60000 AS duration_minutes,
         genre
  FROM songs)
SELECT artist, song, explicit, year, popularity, danceability, energy, key, loudness, mode,
       speechiness, acousticness, instrumentalness, liveness, valence, tempo, duration_minutes,
       CAST(coalesce(idx, k) AS DOUBLE) AS genre_index,
       CAST(coalesce(idx + 1, 0) AS BIGINT) AS hot_position,
       CAST(k AS INTEGER) AS width
FROM z LEFT JOIN v USING (genre) CROSS JOIN k
