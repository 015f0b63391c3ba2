WITH c AS (
  SELECT unnest(list_distinct(list_filter(
      list_transform(string_split(coalesce(genre, ''), ','), lambda x: lower(trim(x))), lambda x: x <> ''))) AS tag
  FROM songs),
i AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, unnest(list_distinct(list_filter(
      list_transform(string_split(coalesce(genre, ''), ','), lambda x: lower(trim(x))), lambda x: x <> ''))) AS tag
  FROM incoming_songs),
d AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, count(*) AS n FROM incoming_songs GROUP BY 1),
s AS (SELECT tag, count(*) AS n FROM c GROUP BY tag)
SELECT i.received_date, i.tag, count(*) AS n_rows, count(*) / any_value(d.n) AS received_share,
       coalesce(any_value(s.n) / (SELECT count(*) FROM songs), 0) AS catalog_share
FROM i JOIN d ON i.received_date = d.received_date LEFT JOIN s ON i.tag = s.tag GROUP BY i.received_date, i.tag
