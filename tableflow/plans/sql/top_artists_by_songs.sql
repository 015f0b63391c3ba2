WITH c AS (
  SELECT lower(trim(nfc_normalize(artist))) AS artist_key, count(*) AS n_rows
  FROM songs WHERE artist IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, artist_key) AS INTEGER) AS rank, artist_key, n_rows
FROM c ORDER BY n_rows DESC, artist_key LIMIT 20
