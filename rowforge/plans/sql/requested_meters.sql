WITH m AS (
  SELECT row_key, family, qualifier, max(version) AS version FROM bill_cells GROUP BY row_key, family, qualifier
),
state AS (
  SELECT c.row_key, c.family, c.qualifier, c.version, max(c.value) AS value
  FROM bill_cells c JOIN m ON c.row_key = m.row_key AND c.family = m.family AND c.qualifier = m.qualifier AND c.version = m.version
  GROUP BY c.row_key, c.family, c.qualifier, c.version
),
k AS (SELECT DISTINCT row_key FROM bill_deletes)
SELECT k.row_key, count(s.row_key) > 0 AS found,
       COALESCE(list(s.family || ':' || s.qualifier || '->' || decode(s.value) ORDER BY s.family, s.qualifier) FILTER (WHERE s.row_key IS NOT NULL), []) AS cells
FROM k LEFT JOIN state s ON s.row_key = k.row_key GROUP BY k.row_key
