WITH d AS (SELECT DISTINCT seq, ts, op, path, data FROM node_log),
l AS (
  SELECT *, lead(seq) OVER (PARTITION BY path ORDER BY seq) AS to_seq,
         count(*) FILTER (WHERE op = 'delete') OVER (PARTITION BY path ORDER BY seq) AS life
  FROM d
)
SELECT path, seq AS from_seq, to_seq, data, row_number() OVER (PARTITION BY path, life ORDER BY seq) - 1 AS data_version
FROM l WHERE op = 'put'
