-- Page number of every landed file path.
SELECT source_file, CAST(regexp_extract(source_file, 'page=([0-9]+)\.json', 1) AS INTEGER) AS page FROM bronze_pages
