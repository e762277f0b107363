WITH d AS (SELECT DISTINCT seq, ts, op, path, data FROM node_log)
SELECT * FROM d
