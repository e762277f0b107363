WITH s AS (
  SELECT value,
         CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f,
         regexp_replace(string_split(value, chr(9))[1], ' +$', '') AS digits
  FROM flow_lines
),
v AS (
  SELECT f[2] AS phone,
         CASE WHEN regexp_full_match(digits, '[0-9]{1,18}')
              THEN DATE '1970-01-01' + CAST(floor(CAST(digits AS BIGINT) / 86400000) AS INTEGER) END AS day,
         CAST(f[7] AS INTEGER) AS up_flow, CAST(f[8] AS INTEGER) AS down_flow,
         CAST(f[9] AS INTEGER) AS up_count_flow, CAST(f[10] AS INTEGER) AS down_count_flow
  FROM s
  WHERE len(f) >= 10
    AND COALESCE(regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
    AND COALESCE(regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
    AND COALESCE(regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
    AND COALESCE(regexp_full_match(f[10], '[+-]?[0-9]+') AND TRY_CAST(f[10] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
)
SELECT phone, day, count(*) AS lines,
       CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
       CAST(sum(up_count_flow) AS BIGINT) AS up_count_flow, CAST(sum(down_count_flow) AS BIGINT) AS down_count_flow
FROM v GROUP BY phone, day
