WITH r AS (
  SELECT row_key, version,
         max(value) FILTER (WHERE qualifier = 'NUM_CURRENT') AS c, max(value) FILTER (WHERE qualifier = 'NUM_PREVIOUS') AS p,
         max(value) FILTER (WHERE qualifier = 'NUM_USAGE') AS u
  FROM bill_cells WHERE family = 'C1' AND qualifier IN ('NUM_CURRENT', 'NUM_PREVIOUS', 'NUM_USAGE')
  GROUP BY row_key, version
),
n AS (
  SELECT row_key, version,
         CASE WHEN regexp_full_match(decode(c), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(decode(c) AS DECIMAL(30, 10)) END AS c,
         CASE WHEN regexp_full_match(decode(p), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(decode(p) AS DECIMAL(30, 10)) END AS p,
         CASE WHEN regexp_full_match(decode(u), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(decode(u) AS DECIMAL(30, 10)) END AS u
  FROM r
),
b AS (SELECT *, lag(c) OVER (PARTITION BY row_key ORDER BY version) AS before FROM n)
SELECT row_key, version, CAST(c AS DOUBLE) AS num_current, CAST(p AS DOUBLE) AS num_previous, CAST(u AS DOUBLE) AS num_usage,
       CASE WHEN c IS NULL OR p IS NULL OR u IS NULL THEN 'unreadable'
            WHEN abs(c - p - u) >= 0.005 THEN 'usage'
            WHEN abs(p - before) >= 0.005 THEN 'gap' END AS problem
FROM b
