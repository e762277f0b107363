WITH anc AS (
  SELECT dir, path, octet_length(content) AS len FROM (
    SELECT path, content,
           CASE WHEN array_to_string(list_slice(string_split(path, '/'), 1, k), '/') = '' THEN '/'
                ELSE array_to_string(list_slice(string_split(path, '/'), 1, k), '/') END AS dir
    FROM (SELECT path, content, UNNEST(generate_series(1, len(string_split(path, '/')) - 1)) AS k FROM fs_files)
  ) WHERE dir <> path
),
dirs AS (SELECT DISTINCT dir FROM anc),
sub AS (SELECT a.dir, count(*) AS below FROM dirs a JOIN dirs b ON b.dir <> a.dir AND starts_with(b.dir, CASE WHEN a.dir = '/' THEN '/' ELSE a.dir || '/' END) GROUP BY a.dir),
usage AS (
  SELECT u.dir, u.n_files, CAST(COALESCE(s.below, 0) + 1 AS BIGINT) AS n_dirs, u.bytes, q.name_quota, q.space_quota
  FROM (SELECT dir, count(*) AS n_files, CAST(sum(len) AS BIGINT) AS bytes FROM anc GROUP BY dir) u
  LEFT JOIN sub s ON s.dir = u.dir LEFT JOIN dir_quotas q ON q.dir = u.dir
)
SELECT dir, n_files, n_dirs, bytes, name_quota, space_quota,
       COALESCE(n_files + n_dirs > name_quota, false) OR COALESCE(bytes > space_quota, false) AS over_quota
FROM usage
