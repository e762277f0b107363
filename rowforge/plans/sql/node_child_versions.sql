WITH d AS (SELECT DISTINCT seq, ts, op, path, data FROM node_log),
l AS (SELECT *, lag(op) OVER (PARTITION BY path ORDER BY seq) AS prev_op FROM d),
c AS (
  SELECT seq, path,
         CASE WHEN regexp_extract(path, '^(.*)/[^/]*$', 1) = '' THEN '/' ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END AS parent,
         CASE WHEN op = 'put' AND prev_op = 'put' THEN 'changed'
              WHEN op = 'put' THEN 'created'
              WHEN op = 'delete' AND prev_op = 'put' THEN 'deleted' END AS change
  FROM l
)
SELECT parent, count(*) AS child_version FROM c WHERE change IN ('created', 'deleted') GROUP BY parent
