WITH best AS (
  SELECT year, artist, song, max(popularity) AS popularity FROM songs
  WHERE year IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL AND popularity IS NOT NULL
  GROUP BY year, artist, song),
ranked AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY popularity DESC, artist, song) AS INTEGER) AS rank,
         artist, song, popularity FROM best)
SELECT * FROM ranked WHERE rank <= 10
