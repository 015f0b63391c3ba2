SELECT year,
       count(*) AS n_songs,
       avg(CASE WHEN NOT isnan(danceability) THEN danceability END) AS avg_danceability,
       avg(CASE WHEN NOT isnan(energy) THEN energy END) AS avg_energy,
       avg(CASE WHEN NOT isnan(valence) THEN valence END) AS avg_valence,
       avg(popularity) AS avg_popularity,
       avg(CAST(explicit AS DOUBLE)) AS explicit_share
FROM songs WHERE year IS NOT NULL GROUP BY year
