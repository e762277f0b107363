WITH m AS (
  SELECT row_key, family, qualifier, max(version) AS version FROM bill_cells GROUP BY row_key, family, qualifier
),
state AS (
  SELECT c.row_key, c.family, c.qualifier, c.version, max(c.value) AS value
  FROM bill_cells c JOIN m ON c.row_key = m.row_key AND c.family = m.family AND c.qualifier = m.qualifier AND c.version = m.version
  GROUP BY c.row_key, c.family, c.qualifier, c.version
),
rd AS (SELECT row_key, value FROM state WHERE family = 'C1' AND qualifier = 'RECORD_DATE')
SELECT s.row_key, s.family, s.qualifier, decode(s.value) AS value FROM state s
WHERE s.row_key NOT IN (SELECT row_key FROM rd)
   OR s.row_key IN (SELECT row_key FROM rd WHERE value >= CAST('2020-06-01' AS BLOB) AND value <= CAST('2020-06-30' AS BLOB))
