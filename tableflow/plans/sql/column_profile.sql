SELECT 'artist' AS column_name, 'string' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "artist" IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan,
       count(DISTINCT "artist") AS n_distinct, CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num, CAST(max(length("artist")) AS INTEGER) AS max_length
FROM songs
UNION ALL
SELECT 'song' AS column_name, 'string' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "song" IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan,
       count(DISTINCT "song") AS n_distinct, CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num, CAST(max(length("song")) AS INTEGER) AS max_length
FROM songs
UNION ALL
SELECT 'duration_ms' AS column_name, 'int' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "duration_ms" IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan,
       count(DISTINCT "duration_ms") AS n_distinct, CAST(min("duration_ms") AS DOUBLE) AS min_num, CAST(max("duration_ms") AS DOUBLE) AS max_num, CAST(NULL AS INTEGER) AS max_length
FROM songs
UNION ALL
SELECT 'explicit' AS column_name, 'boolean' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "explicit" IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan,
       count(DISTINCT "explicit") AS n_distinct, CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num, CAST(NULL AS INTEGER) AS max_length
FROM songs
UNION ALL
SELECT 'year' AS column_name, 'int' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "year" IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan,
       count(DISTINCT "year") AS n_distinct, CAST(min("year") AS DOUBLE) AS min_num, CAST(max("year") AS DOUBLE) AS max_num, CAST(NULL AS INTEGER) AS max_length
FROM songs
UNION ALL
SELECT 'popularity' AS column_name, 'int' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "popularity" IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan,
       count(DISTINCT "popularity") AS n_distinct, CAST(min("popularity") AS DOUBLE) AS min_num, CAST(max("popularity") AS DOUBLE) AS max_num, CAST(NULL AS INTEGER) AS max_length
FROM songs
UNION ALL
SELECT 'danceability' AS column_name, 'double' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "danceability" IS NULL) AS n_null, count(*) FILTER (WHERE isnan("danceability")) AS n_nan,
       count(DISTINCT "danceability") AS n_distinct, CAST(min(CASE WHEN NOT isnan("danceability") THEN "danceability" END) AS DOUBLE) AS min_num, CAST(max(CASE WHEN NOT isnan("danceability") THEN "danceability" END) AS DOUBLE) AS max_num, CAST(NULL AS INTEGER) AS max_length
FROM songs
UNION ALL
SELECT 'energy' AS column_name, 'double' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "energy" IS NULL) AS n_null, count(*) FILTER (WHERE isnan("energy")) AS n_nan,
       count(DISTINCT "energy") AS n_distinct, CAST(min(CASE WHEN NOT isnan("energy") THEN "energy" END) AS DOUBLE) AS min_num, CAST(max(CASE WHEN NOT isnan("energy") THEN "energy" END) AS DOUBLE) AS max_num, CAST(NULL AS INTEGER) AS max_length
FROM songs
UNION ALL
SELECT 'key' AS column_name, 'int' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "key" IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan,
       count(DISTINCT "key") AS n_distinct, CAST(min("key") AS DOUBLE) AS min_num, CAST(max("key") AS DOUBLE) AS max_num, CAST(NULL AS INTEGER) AS max_length
FROM songs
UNION ALL
SELECT 'loudness' AS column_name, 'double' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "loudness" IS NULL) AS n_null, count(*) FILTER (WHERE isnan("loudness")) AS n_nan,
       count(DISTINCT "loudness") AS n_distinct, CAST(min(CASE WHEN NOT isnan("loudness") THEN "loudness" END) AS DOUBLE) AS min_num, CAST(max(CASE WHEN NOT isnan("loudness") THEN "loudness" END) AS DOUBLE) AS max_num, CAST(NULL AS INTEGER) AS max_length
FROM songs
UNION ALL
SELECT 'mode' AS column_name, 'int' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "mode" IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan,
       count(DISTINCT "mode") AS n_distinct, CAST(min("mode") AS DOUBLE) AS min_num, CAST(max("mode") AS DOUBLE) AS max_num, CAST(NULL AS INTEGER) AS max_length
FROM songs
UNION ALL
SELECT 'speechiness' AS column_name, 'double' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "speechiness" IS NULL) AS n_null, count(*) FILTER (WHERE isnan("speechiness")) AS n_nan,
       count(DISTINCT "speechiness") AS n_distinct, CAST(min(CASE WHEN NOT isnan("speechiness") THEN "speechiness" END) AS DOUBLE) AS min_num, CAST(max(CASE WHEN NOT isnan("speechiness") THEN "speechiness" END) AS DOUBLE) AS max_num, CAST(NULL AS INTEGER) AS max_length
FROM songs
UNION ALL
SELECT 'acousticness' AS column_name, 'double' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "acousticness" IS NULL) AS n_null, count(*) FILTER (WHERE isnan("acousticness")) AS n_nan,
       count(DISTINCT "acousticness") AS n_distinct, CAST(min(CASE WHEN NOT isnan("acousticness") THEN "acousticness" END) AS DOUBLE) AS min_num, CAST(max(CASE WHEN NOT isnan("acousticness") THEN "acousticness" END) AS DOUBLE) AS max_num, CAST(NULL AS INTEGER) AS max_length
FROM songs
UNION ALL
SELECT 'instrumentalness' AS column_name, 'double' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "instrumentalness" IS NULL) AS n_null, count(*) FILTER (WHERE isnan("instrumentalness")) AS n_nan,
       count(DISTINCT "instrumentalness") AS n_distinct, CAST(min(CASE WHEN NOT isnan("instrumentalness") THEN "instrumentalness" END) AS DOUBLE) AS min_num, CAST(max(CASE WHEN NOT isnan("instrumentalness") THEN "instrumentalness" END) AS DOUBLE) AS max_num, CAST(NULL AS INTEGER) AS max_length
FROM songs
UNION ALL
SELECT 'liveness' AS column_name, 'double' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "liveness" IS NULL) AS n_null, count(*) FILTER (WHERE isnan("liveness")) AS n_nan,
       count(DISTINCT "liveness") AS n_distinct, CAST(min(CASE WHEN NOT isnan("liveness") THEN "liveness" END) AS DOUBLE) AS min_num, CAST(max(CASE WHEN NOT isnan("liveness") THEN "liveness" END) AS DOUBLE) AS max_num, CAST(NULL AS INTEGER) AS max_length
FROM songs
UNION ALL
SELECT 'valence' AS column_name, 'double' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "valence" IS NULL) AS n_null, count(*) FILTER (WHERE isnan("valence")) AS n_nan,
       count(DISTINCT "valence") AS n_distinct, CAST(min(CASE WHEN NOT isnan("valence") THEN "valence" END) AS DOUBLE) AS min_num, CAST(max(CASE WHEN NOT isnan("valence") THEN "valence" END) AS DOUBLE) AS max_num, CAST(NULL AS INTEGER) AS max_length
FROM songs
UNION ALL
SELECT 'tempo' AS column_name, 'double' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "tempo" IS NULL) AS n_null, count(*) FILTER (WHERE isnan("tempo")) AS n_nan,
       count(DISTINCT "tempo") AS n_distinct, CAST(min(CASE WHEN NOT isnan("tempo") THEN "tempo" END) AS DOUBLE) AS min_num, CAST(max(CASE WHEN NOT isnan("tempo") THEN "tempo" END) AS DOUBLE) AS max_num, CAST(NULL AS INTEGER) AS max_length
FROM songs
UNION ALL
SELECT 'genre' AS column_name, 'string' AS data_type, count(*) AS n_rows,
       count(*) FILTER (WHERE "genre" IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan,
       count(DISTINCT "genre") AS n_distinct, CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num, CAST(max(length("genre")) AS INTEGER) AS max_length
FROM songs
