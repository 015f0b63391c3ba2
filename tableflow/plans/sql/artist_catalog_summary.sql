SELECT lower(trim(nfc_normalize(artist))) AS artist_key,
       count(*) AS n_rows,
       count(DISTINCT lower(trim(nfc_normalize(song)))) AS n_titles,
       avg(popularity) AS avg_popularity,
       min(year) AS first_year,
       max(year) AS last_year
FROM songs WHERE artist IS NOT NULL GROUP BY 1
