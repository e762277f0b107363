WITH r AS (
  SELECT row_key, version, value,
         date_trunc('month', DATE '1970-01-01' + CAST(floor(version / 86400000) AS INTEGER)) AS month,
         CASE WHEN regexp_full_match(decode(value), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(decode(value) AS DOUBLE) END AS n
  FROM bill_cells WHERE family = 'C1' AND qualifier = 'NUM_USAGE'
),
top AS (
  SELECT row_key, month, max(version) AS version FROM r GROUP BY row_key, month
),
newest AS (
  SELECT r.row_key, r.month, max(r.value) AS value
  FROM r JOIN top ON r.row_key = top.row_key AND r.month = top.month AND r.version = top.version
  GROUP BY r.row_key, r.month
)
SELECT n.row_key, CAST(n.month AS DATE) AS month,
       CASE WHEN regexp_full_match(decode(n.value), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(decode(n.value) AS DOUBLE) END AS usage,
       c.puts, c.unreadable
FROM newest n JOIN (
  SELECT row_key, month, count(*) AS puts, count(*) FILTER (WHERE n IS NULL) AS unreadable FROM r GROUP BY row_key, month
) c ON c.row_key = n.row_key AND c.month = n.month
