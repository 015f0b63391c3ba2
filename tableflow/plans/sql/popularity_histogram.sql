WITH v AS (SELECT CAST(popularity AS DOUBLE) AS x FROM songs WHERE popularity IS NOT NULL),
m AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 IS NULL THEN 0.0 WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN hi0 IS NULL THEN 1.0 WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM m),
b AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 20) AS bin_lo,
         CASE WHEN i = 19 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 20) END AS bin_hi
  FROM r CROSS JOIN range(20) AS s(i))
SELECT bin, bin_lo, bin_hi, count(x) AS n
FROM b LEFT JOIN v ON x >= bin_lo AND (x < bin_hi OR bin = 19)
GROUP BY bin, bin_lo, bin_hi
