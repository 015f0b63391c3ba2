WITH p AS (
  SELECT row_number() OVER () AS rid, explicit, danceability AS x, energy AS y FROM songs
  WHERE danceability IS NOT NULL AND energy IS NOT NULL AND NOT isnan(danceability) AND NOT isnan(energy)),
r AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM p),
c AS (
  SELECT rid, any_value(explicit) AS explicit,
         CAST(count(*) FILTER (WHERE x0 + i * ((x1 - x0) / 20) <= x) AS INTEGER) AS x_bin,
         CAST(count(*) FILTER (WHERE y0 + i * ((y1 - y0) / 20) <= y) AS INTEGER) AS y_bin
  FROM p CROSS JOIN r CROSS JOIN range(1, 20) AS s(i) GROUP BY rid)
SELECT x_bin, y_bin, explicit, count(*) AS n FROM c GROUP BY x_bin, y_bin, explicit
