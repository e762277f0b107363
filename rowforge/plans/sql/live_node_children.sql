WITH d AS (SELECT DISTINCT seq, ts, op, path, data FROM node_log),
ld AS (SELECT path, max(seq) AS last_delete FROM d WHERE op = 'delete' GROUP BY path),
p AS (
  SELECT d.* FROM d LEFT JOIN ld ON d.path = ld.path
  WHERE d.op = 'put' AND (ld.last_delete IS NULL OR d.seq > ld.last_delete)
),
agg AS (SELECT path, count(*) - 1 AS data_version, min(seq) AS created_seq, max(seq) AS modified_seq FROM p GROUP BY path),
snap AS (
  SELECT a.path, m.data, CAST(a.data_version AS BIGINT) AS data_version, a.created_seq, a.modified_seq,
         c.ts AS ctime, m.ts AS mtime
  FROM agg a JOIN p c ON c.path = a.path AND c.seq = a.created_seq JOIN p m ON m.path = a.path AND m.seq = a.modified_seq
)
SELECT CASE WHEN regexp_extract(path, '^(.*)/[^/]*$', 1) = '' THEN '/' ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END AS parent, regexp_extract(path, '[^/]*$') AS child FROM snap
