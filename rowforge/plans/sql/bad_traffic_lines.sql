WITH s AS (SELECT file, line_no, value, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f FROM flow_lines),
r AS (
  SELECT file, line_no, value,
         CASE WHEN len(f) < 10 THEN 'short'
              WHEN NOT (COALESCE(regexp_full_match(f[7], '[+-]?[0-9]+'), false) AND COALESCE(regexp_full_match(f[8], '[+-]?[0-9]+'), false) AND COALESCE(regexp_full_match(f[9], '[+-]?[0-9]+'), false) AND COALESCE(regexp_full_match(f[10], '[+-]?[0-9]+'), false)) THEN 'not_integer'
              WHEN NOT (COALESCE(regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) AND COALESCE(regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) AND COALESCE(regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) AND COALESCE(regexp_full_match(f[10], '[+-]?[0-9]+') AND TRY_CAST(f[10] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN 'overflow' END AS reason
  FROM s
)
SELECT * FROM r WHERE reason IS NOT NULL
