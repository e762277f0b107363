WITH s AS (SELECT file, line_no, value, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f FROM draw_lines)
SELECT DISTINCT CASE WHEN CAST(f[6] AS INTEGER) > 15 THEN 1 ELSE 0 END AS route, value FROM s WHERE len(f) >= 6 AND COALESCE(regexp_full_match(f[6], '[+-]?[0-9]+') AND TRY_CAST(f[6] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
