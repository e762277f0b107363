WITH s AS (SELECT file, line_no, value, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f FROM flow_lines),
v AS (
  SELECT file, line_no, f[2] AS phone,
         CAST(f[7] AS INTEGER) AS up_flow, CAST(f[8] AS INTEGER) AS down_flow,
         CAST(f[9] AS INTEGER) AS up_count_flow, CAST(f[10] AS INTEGER) AS down_count_flow
  FROM s
  WHERE len(f) >= 10 AND COALESCE(regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) AND COALESCE(regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) AND COALESCE(regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) AND COALESCE(regexp_full_match(f[10], '[+-]?[0-9]+') AND TRY_CAST(f[10] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
)
SELECT phone, CASE WHEN starts_with(phone, '135') THEN 0 WHEN starts_with(phone, '136') THEN 1 WHEN starts_with(phone, '137') THEN 2 ELSE 3 END AS route FROM (SELECT DISTINCT phone FROM v)
