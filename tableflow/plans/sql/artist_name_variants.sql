WITH r AS (SELECT artist, count(*) AS n FROM songs WHERE artist IS NOT NULL GROUP BY artist)
SELECT lower(trim(nfc_normalize(artist))) AS artist_key, list_sort(list(artist)) AS variants,
       CAST(count(*) AS INTEGER) AS n_variants, CAST(sum(n) AS BIGINT) AS n_rows
FROM r GROUP BY 1 HAVING count(*) >= 2
