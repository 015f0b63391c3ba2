WITH tagged AS (
  SELECT s.popularity, unnest(list_distinct(list_filter(
      list_transform(string_split(coalesce(s.genre, ''), ','), lambda x: lower(trim(x))), lambda x: x <> ''))) AS tag
  FROM songs s)
SELECT tag, count(*) AS n_rows, avg(popularity) AS avg_popularity FROM tagged GROUP BY tag
