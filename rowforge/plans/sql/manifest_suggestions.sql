-- missing manifest paths beside the existing paths within one edit, after dropping case, outer spaces and final slashes
WITH log AS (SELECT DISTINCT ON (seq) seq, op, path FROM node_log),
existing AS (
  SELECT 'file' AS kind, path FROM fs_files
  UNION ALL SELECT 'node', path FROM log GROUP BY path HAVING max_by(op, seq) = 'put'
),
missing AS (SELECT DISTINCT kind, path FROM path_manifest m WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.kind = m.kind AND e.path = m.path)),
plain_missing AS (SELECT *, translate(rtrim(ltrim(path, ' '), ' /'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM missing),
plain_existing AS (SELECT *, translate(rtrim(ltrim(path, ' '), ' /'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM existing)
SELECT m.kind, m.path, e.path AS candidate, levenshtein(m.text, e.text)::INT AS edits
FROM plain_missing m JOIN plain_existing e ON m.kind = e.kind AND levenshtein(m.text, e.text) <= 1
