WITH f AS (
  SELECT file_name, CAST(regexp_extract(file_name, 'drop_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS drop_date,
         min(landed_at) AS landed_at, count(*) AS n_lines
  FROM song_lines GROUP BY file_name),
d AS (SELECT *, CAST(date_diff('day', drop_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_late FROM f)
SELECT drop_date, count(*) AS n_files, CAST(sum(n_lines) AS BIGINT) AS n_lines,
       count(*) FILTER (WHERE days_late >= 1) AS n_late_files, max(days_late) AS max_days_late
FROM d GROUP BY drop_date
