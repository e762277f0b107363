WITH s AS (SELECT file, line_no, value, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f FROM pair_lines),
v AS (SELECT DISTINCT f[1] AS word, CAST(f[2] AS INTEGER) AS num FROM s WHERE len(f) >= 2 AND COALESCE(regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
SELECT CAST(row_number() OVER (ORDER BY word, num) AS BIGINT) AS position, word, num FROM v
