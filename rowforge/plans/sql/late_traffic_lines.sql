WITH s AS (
  SELECT file, line_no, regexp_replace(string_split(value, chr(9))[1], ' +$', '') AS digits FROM flow_lines
),
t AS (
  SELECT file, line_no, CAST(digits AS BIGINT) AS ts_millis FROM s WHERE regexp_full_match(digits, '[0-9]{1,18}')
),
p AS (
  SELECT *, max(ts_millis) OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM t
)
SELECT file, line_no, ts_millis, prior - ts_millis AS behind_ms FROM p WHERE ts_millis < prior
