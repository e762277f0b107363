WITH live AS (
  SELECT * FROM bill_cells c
  WHERE NOT EXISTS (SELECT 1 FROM bill_deletes d WHERE d.row_key = c.row_key AND d.version >= c.version)
),
m AS (SELECT row_key, family, qualifier, max(version) AS version FROM live GROUP BY row_key, family, qualifier)
SELECT c.row_key, c.family, c.qualifier, c.version, max(c.value) AS value
FROM live c JOIN m ON c.row_key = m.row_key AND c.family = m.family AND c.qualifier = m.qualifier AND c.version = m.version
GROUP BY c.row_key, c.family, c.qualifier, c.version
