WITH s AS (SELECT value, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f FROM flow_lines),
v AS (
  SELECT f[2] AS phone, TRY_CAST(regexp_extract(f[1], '^([0-9]+) *$', 1) AS BIGINT) AS ms, CAST(f[7] AS BIGINT) AS up, CAST(f[8] AS BIGINT) AS down
  FROM s
  WHERE len(f) >= 10 AND COALESCE(regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) AND COALESCE(regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) AND COALESCE(regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) AND COALESCE(regexp_full_match(f[10], '[+-]?[0-9]+') AND TRY_CAST(f[10] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
),
g AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY phone ORDER BY ms) < 1800000 THEN 0 ELSE 1 END AS starts FROM v WHERE ms IS NOT NULL),
n AS (SELECT *, sum(starts) OVER (PARTITION BY phone ORDER BY ms, starts DESC ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT phone, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS lines, CAST(sum(up) AS BIGINT) AS up_flow, CAST(sum(down) AS BIGINT) AS down_flow
FROM n GROUP BY phone, session
