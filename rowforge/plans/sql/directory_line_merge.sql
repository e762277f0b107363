WITH t AS (SELECT path, CASE WHEN regexp_extract(path, '^(.*)/[^/]*$', 1) = '' THEN '/' ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END AS dir, decode(content) AS txt FROM fs_files),
p AS (SELECT path, dir, regexp_split_to_array(txt, '\r\n|\r|\n') AS pieces, regexp_extract_all(txt, '\r\n|\r|\n') AS terms FROM t),
u AS (SELECT path, dir, pieces, terms, UNNEST(generate_series(1, len(pieces))) AS i FROM p),
lines AS (
  SELECT path, dir, i, pieces[i] AS value, COALESCE(terms[i], '') AS term FROM u
  WHERE NOT (i = len(pieces) AND pieces[i] = '')
),
offs AS (
  SELECT path, dir, i, value,
         CAST(COALESCE(sum(strlen(value) + strlen(term)) OVER (PARTITION BY path ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS "offset"
  FROM lines
)
SELECT dir, CAST(row_number() OVER (PARTITION BY dir ORDER BY path, i) - 1 AS BIGINT) AS pos, value FROM offs
