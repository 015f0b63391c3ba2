WITH tagged AS (
  SELECT s.year, unnest(list_distinct(list_filter(
      list_transform(string_split(coalesce(s.genre, ''), ','), lambda x: lower(trim(x))), lambda x: x <> ''))) AS tag
  FROM songs s WHERE s.year IS NOT NULL),
n AS (SELECT year, count(*) AS n_year FROM songs WHERE year IS NOT NULL GROUP BY year),
sh AS (SELECT t.year, t.tag, count(*) / any_value(n.n_year) AS share
       FROM tagged t JOIN n USING (year) GROUP BY t.year, t.tag)
SELECT a.year, a.tag, a.share, b.share AS prev_share, a.share - b.share AS share_change
FROM sh a LEFT JOIN sh b ON b.tag = a.tag AND b.year = a.year - 1
