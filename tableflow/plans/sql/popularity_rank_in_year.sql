SELECT artist, song, year, popularity,
       percent_rank() OVER (PARTITION BY year ORDER BY popularity) AS pct_rank
FROM songs WHERE year IS NOT NULL AND popularity IS NOT NULL
