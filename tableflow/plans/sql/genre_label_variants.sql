WITH r AS (SELECT genre, count(*) AS n FROM songs WHERE genre IS NOT NULL GROUP BY genre),
k AS (
  SELECT genre, n, array_to_string(list_sort(list_distinct(list_filter(
      list_transform(string_split(genre, ','), lambda x: lower(trim(x))), lambda x: x <> ''))), ', ') AS genre_norm
  FROM r)
SELECT genre_norm, list_sort(list(genre)) AS variants, CAST(count(*) AS INTEGER) AS n_variants, CAST(sum(n) AS BIGINT) AS n_rows
FROM k GROUP BY genre_norm HAVING count(*) >= 2
