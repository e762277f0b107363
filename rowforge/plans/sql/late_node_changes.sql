WITH d AS (SELECT DISTINCT seq, ts, op, path, data FROM node_log),
p AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d)
SELECT seq, path, ts, CAST(epoch_us(prior) - epoch_us(ts) AS BIGINT) AS behind_us FROM p WHERE ts < prior
