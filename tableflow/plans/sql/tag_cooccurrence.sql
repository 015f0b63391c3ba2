WITH r AS (
  SELECT row_number() OVER () AS rid, list_distinct(list_filter(
      list_transform(string_split(coalesce(genre, ''), ','), lambda x: lower(trim(x))), lambda x: x <> '')) AS tags
  FROM songs),
t AS (SELECT rid, unnest(tags) AS tag FROM r)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_rows
FROM t a JOIN t b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY a.tag, b.tag
