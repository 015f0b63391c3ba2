WITH p AS (
  SELECT explicit, danceability AS x, energy AS y FROM songs
  WHERE danceability IS NOT NULL AND energy IS NOT NULL AND NOT isnan(danceability) AND NOT isnan(energy)),
g AS (
  SELECT 'all' AS explicit_group, x, y FROM p
  UNION ALL
  SELECT CASE WHEN explicit IS NULL THEN 'null' WHEN explicit THEN 'true' ELSE 'false' END, x, y FROM p)
SELECT explicit_group, count(*) AS n,
       CASE WHEN count(*) < 2 OR var_samp(x) = 0 OR var_samp(y) = 0 THEN NULL ELSE corr(x, y) END AS correlation
FROM g GROUP BY explicit_group
