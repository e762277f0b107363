WITH s AS (SELECT file, line_no, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), chr(44)) END AS f FROM word_lines)
SELECT file, line_no, CAST(UNNEST(generate_series(0, len(f) - 1)) AS INTEGER) AS pos, UNNEST(f) AS word FROM s
