WITH s AS (SELECT file, line_no, value, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f FROM pair_lines),
r AS (
  SELECT file, line_no, value,
         CASE WHEN len(f) < 2 THEN 'short' WHEN NOT COALESCE(regexp_full_match(f[2], '[+-]?[0-9]+'), false) THEN 'not_integer' WHEN NOT COALESCE(regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) THEN 'overflow' END AS reason
  FROM s
)
SELECT * FROM r WHERE reason IS NOT NULL
