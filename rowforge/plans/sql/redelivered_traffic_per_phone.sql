WITH s AS (SELECT value, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f FROM flow_lines),
v AS (
  SELECT value, f[2] AS phone, CAST(f[7] AS BIGINT) AS a, CAST(f[8] AS BIGINT) AS b, CAST(f[9] AS BIGINT) AS c, CAST(f[10] AS BIGINT) AS d,
         row_number() OVER (PARTITION BY value) AS delivery
  FROM s
  WHERE len(f) >= 10 AND COALESCE(regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) AND COALESCE(regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) AND COALESCE(regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) AND COALESCE(regexp_full_match(f[10], '[+-]?[0-9]+') AND TRY_CAST(f[10] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
)
SELECT phone, count(*) AS extra_lines, CAST(sum(a) AS BIGINT) AS extra_up_flow, CAST(sum(b) AS BIGINT) AS extra_down_flow,
       CAST(sum(c) AS BIGINT) AS extra_up_count_flow, CAST(sum(d) AS BIGINT) AS extra_down_count_flow
FROM v WHERE delivery > 1 GROUP BY phone
