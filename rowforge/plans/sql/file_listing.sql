SELECT path, regexp_extract(path, '[^/]*$') AS name, CAST(octet_length(content) AS BIGINT) AS length, CAST(ceil(octet_length(content) / 134217728.0) AS BIGINT) AS est_blocks FROM fs_files
