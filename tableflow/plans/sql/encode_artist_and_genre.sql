WITH va AS (
  SELECT artist, row_number() OVER (ORDER BY count(*) DESC, artist) - 1 AS idx
  FROM songs WHERE artist IS NOT NULL AND artist <> '' GROUP BY artist),
vg AS (
  SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS idx
  FROM songs WHERE genre IS NOT NULL AND genre <> '' GROUP BY genre),
ka AS (SELECT count(*) AS k FROM va),
kg AS (SELECT count(*) AS k FROM vg)
SELECT s.artist, s.song, s.genre,
       CAST(coalesce(va.idx, ka.k) AS DOUBLE) AS artist_index,
       CAST(coalesce(vg.idx, kg.k) AS DOUBLE) AS genre_index,
       CAST(ka.k AS INTEGER) AS artist_width,
       CAST(kg.k AS INTEGER) AS genre_width
FROM songs s LEFT JOIN va ON s.artist = va.artist LEFT JOIN vg ON s.genre = vg.genre CROSS JOIN ka CROSS JOIN kg
