WITH t AS (SELECT CASE WHEN regexp_extract(path, '^(.*)/[^/]*$', 1) = '' THEN '/' ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END AS dir, path, content FROM fs_files)
SELECT dir, count(*) AS n_files, unhex(string_agg(hex(content), '' ORDER BY path)) AS content FROM t GROUP BY dir
