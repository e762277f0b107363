WITH s AS (SELECT value, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f FROM flow_lines),
v AS (
  SELECT f[2] AS phone, f[5] AS host, f[11] AS status, CAST(f[7] AS BIGINT) AS up, CAST(f[8] AS BIGINT) AS down
  FROM s
  WHERE len(f) >= 10 AND COALESCE(regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) AND COALESCE(regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) AND COALESCE(regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) AND COALESCE(regexp_full_match(f[10], '[+-]?[0-9]+') AND TRY_CAST(f[10] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
)
SELECT host, count(*) AS lines, count(DISTINCT phone) AS phones, CAST(sum(up) AS BIGINT) AS up_flow, CAST(sum(down) AS BIGINT) AS down_flow,
       count(*) FILTER (WHERE regexp_full_match(status, '[45][0-9][0-9]')) AS failed
FROM v GROUP BY host
