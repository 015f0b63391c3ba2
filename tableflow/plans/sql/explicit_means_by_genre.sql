WITH tagged AS (
  SELECT s.explicit, s.danceability, s.energy, unnest(list_distinct(list_filter(
      list_transform(string_split(coalesce(s.genre, ''), ','), lambda x: lower(trim(x))), lambda x: x <> ''))) AS tag
  FROM songs s WHERE s.explicit IS NOT NULL)
SELECT tag, explicit, count(*) AS n_rows,
       avg(CASE WHEN NOT isnan(danceability) THEN danceability END) AS avg_danceability,
       avg(CASE WHEN NOT isnan(energy) THEN energy END) AS avg_energy
FROM tagged GROUP BY tag, explicit
