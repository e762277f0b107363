-- each put belongs to the first delete of its meter at or after its version
WITH removed AS (
  SELECT c.*, (SELECT min(d.version) FROM bill_deletes d WHERE d.row_key = c.row_key AND d.version >= c.version) AS deleted_at
  FROM bill_cells c
)
SELECT row_key, deleted_at, family, qualifier, max(version) AS version, max(value) FILTER (version = newest) AS value
FROM (SELECT *, max(version) OVER (PARTITION BY row_key, deleted_at, family, qualifier) AS newest FROM removed WHERE deleted_at IS NOT NULL)
GROUP BY row_key, deleted_at, family, qualifier
