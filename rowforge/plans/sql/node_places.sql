-- live nodes in tree order: names compared level by level, a path before all paths below it
WITH log AS (SELECT DISTINCT ON (seq) seq, op, path FROM node_log),
live AS (SELECT path FROM log GROUP BY path HAVING max_by(op, seq) = 'put'),
placed AS (SELECT path, row_number() OVER (ORDER BY string_split(path, '/')) AS pos FROM live)
SELECT a.path, a.pos, a.pos + (SELECT count(*) FROM live b WHERE starts_with(b.path, a.path || '/')) AS last_pos FROM placed a
