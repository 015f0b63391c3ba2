SELECT genre, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS DOUBLE) AS genre_index
FROM songs WHERE genre IS NOT NULL AND genre <> '' GROUP BY genre
