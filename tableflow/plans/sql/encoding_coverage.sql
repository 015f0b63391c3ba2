WITH v AS (SELECT DISTINCT genre FROM songs WHERE genre IS NOT NULL AND genre <> ''),
e AS (
  SELECT CAST(timezone('UTC', i.received_at) AS DATE) AS received_date, v.genre IS NULL AS unknown
  FROM incoming_songs i LEFT JOIN v ON i.genre = v.genre)
SELECT received_date, count(*) AS n_rows, count(*) FILTER (WHERE unknown) AS n_unknown,
       count(*) FILTER (WHERE unknown) / count(*) AS unknown_share
FROM e GROUP BY received_date
