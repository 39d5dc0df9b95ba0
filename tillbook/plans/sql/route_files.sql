-- JSON, CSV or skip for every landing file, by its name alone.
WITH f AS (SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name FROM landing_files)
SELECT file_id, file_path, file_name,
       CASE WHEN starts_with(file_name, '.') THEN 'skip'
            WHEN ends_with(lower(file_name), '.json') THEN 'json'
            WHEN ends_with(lower(file_name), '.csv') THEN 'csv' ELSE 'skip' END AS fmt,
       received_at
FROM f
