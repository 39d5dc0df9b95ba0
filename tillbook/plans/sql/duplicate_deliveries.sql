-- Landing paths delivered more than once.
SELECT file_path, count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received,
       arg_min(file_id, (received_at, file_id)) AS first_file_id,
       count(DISTINCT coalesce('T' || payload, 'N')) > 1 AS changed
FROM landing_files GROUP BY file_path HAVING count(*) >= 2
