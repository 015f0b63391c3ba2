WITH f AS (
  SELECT file_name, CAST(regexp_extract(file_name, 'drop_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS drop_date,
         min(landed_at) AS landed_at
  FROM song_lines GROUP BY file_name),
d AS (SELECT *, CAST(date_diff('day', drop_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_late FROM f)
SELECT file_name, drop_date, landed_at, days_late FROM d WHERE days_late > 7
