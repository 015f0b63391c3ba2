WITH r AS (SELECT max(replaced_at) AS replaced_at FROM catalog_refreshes)
SELECT CAST(regexp_extract(file_name, 'drop_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS drop_date,
       max(landed_at) AS latest_landed_at, any_value(r.replaced_at) AS replaced_at,
       coalesce(max(landed_at) > any_value(r.replaced_at), true) AS is_stale
FROM song_lines, r GROUP BY 1
