WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempted_at, attempt_id) AS place FROM staging_status),
first_ok AS (SELECT request_id, min(place) AS place FROM ranked WHERE status = 'ok' GROUP BY request_id)
SELECT r.request_id, count(*) FILTER (WHERE r.status = 'failed' AND (f.place IS NULL OR r.place < f.place)) AS n_failed,
       max(r.attempted_at) FILTER (WHERE r.place = f.place) AS succeeded_at
FROM ranked r LEFT JOIN first_ok f ON r.request_id = f.request_id GROUP BY r.request_id
