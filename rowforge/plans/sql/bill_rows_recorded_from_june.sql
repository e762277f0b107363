WITH m AS (
  SELECT row_key, family, qualifier, max(version) AS version FROM bill_cells GROUP BY row_key, family, qualifier
),
state AS (
  SELECT c.row_key, c.family, c.qualifier, c.version, max(c.value) AS value
  FROM bill_cells c JOIN m ON c.row_key = m.row_key AND c.family = m.family AND c.qualifier = m.qualifier AND c.version = m.version
  GROUP BY c.row_key, c.family, c.qualifier, c.version
),
rd AS (SELECT row_key, value FROM state WHERE family = 'C1' AND qualifier = 'RECORD_DATE'),
rows AS (SELECT DISTINCT row_key FROM state)
SELECT r.row_key, decode(rd.value) AS record_date FROM rows r LEFT JOIN rd ON rd.row_key = r.row_key
WHERE rd.value IS NULL OR rd.value >= CAST('2020-06-01' AS BLOB)
