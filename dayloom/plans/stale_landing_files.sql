-- Leftover files in bronze and whether a proper page file of the same day has their page.
WITH named AS (SELECT source_file, dt, page, regexp_extract(source_file, '[^/]*$') AS file_name FROM bronze_pages)
SELECT s.source_file, s.dt, s.page, s.file_name,
       EXISTS (SELECT 1 FROM named p WHERE p.dt = s.dt AND p.page = s.page
                 AND regexp_full_match(p.file_name, 'page=[0-9]+\.json')) AS shadows
FROM named s
WHERE NOT regexp_full_match(s.file_name, 'page=[0-9]+\.json')
