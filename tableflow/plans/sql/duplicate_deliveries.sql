WITH c AS (
  SELECT file_name, min(landed_at) AS landed_at, count(*) AS n_lines,
         string_agg(text, chr(10) ORDER BY line_no) AS content
  FROM song_lines GROUP BY file_name),
o AS (
  SELECT file_name, n_lines,
         first_value(file_name) OVER (PARTITION BY content, n_lines ORDER BY landed_at, file_name) AS original_file_name
  FROM c)
SELECT file_name, original_file_name, n_lines FROM o WHERE file_name <> original_file_name
