SELECT feed, path, CAST(strlen(content) AS BIGINT) AS size_bytes, sha256(content) AS sha256
FROM (SELECT 'demand' AS feed, path, content FROM grid_page_files
      UNION ALL SELECT 'weather', path, content FROM station_files)
WHERE content <> ''
