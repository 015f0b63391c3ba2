WITH v AS (
  SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS idx
  FROM songs WHERE genre IS NOT NULL AND genre <> '' GROUP BY genre),
k AS (SELECT count(*) AS k FROM v)
SELECT i.artist, i.song, i.genre, i.received_at,
       CAST(coalesce(v.idx, k.k) AS DOUBLE) AS genre_index,
       CAST(coalesce(v.idx + 1, 0) AS BIGINT) AS hot_position,
       CAST(k.k AS INTEGER) AS width
FROM incoming_songs i LEFT JOIN v ON i.genre = v.genre CROSS JOIN k
