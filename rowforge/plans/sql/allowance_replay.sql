-- an allowance of 300 that refills by one a minute, replayed line by line (in units of 1/60000)
WITH RECURSIVE parts AS (SELECT file, line_no, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM flow_lines),
valid AS (
  SELECT f[2] AS phone, TRY_CAST(rtrim(f[1], ' ') AS BIGINT) AS ms, greatest(f[7]::BIGINT + f[8]::BIGINT, 0) AS amount, file, line_no FROM parts
  WHERE len(f) >= 10 AND regexp_full_match(rtrim(f[1], ' '), '[0-9]+')
    AND (SELECT bool_and(regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INT) IS NOT NULL) FROM (SELECT unnest(f[7:10]) AS x))
),
placed AS (SELECT *, row_number() OVER (PARTITION BY phone ORDER BY ms, file, line_no) AS n FROM valid WHERE ms IS NOT NULL),
replay AS (
  SELECT phone, n, ms, amount, amount <= 300 AS ok, CASE WHEN amount <= 300 THEN (300 - amount) * 60000 ELSE 18000000 END AS budget FROM placed WHERE n = 1
  UNION ALL
  SELECT p.phone, p.n, p.ms, p.amount, p.amount * 60000 <= least(18000000, r.budget + p.ms - r.ms),
    least(18000000, r.budget + p.ms - r.ms) - CASE WHEN p.amount * 60000 <= least(18000000, r.budget + p.ms - r.ms) THEN p.amount * 60000 ELSE 0 END
  FROM replay r JOIN placed p ON p.phone = r.phone AND p.n = r.n + 1
)
SELECT phone, count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS refused,
  coalesce(sum(amount) FILTER (ok), 0)::BIGINT AS accepted_amount, coalesce(sum(amount) FILTER (NOT ok), 0)::BIGINT AS refused_amount
FROM replay GROUP BY phone
