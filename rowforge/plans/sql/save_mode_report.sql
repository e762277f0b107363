SELECT * FROM (VALUES
  ('create', 'errorifexists', 'written', (SELECT count(*) FROM pair_lines)),
  ('write again', 'errorifexists', 'refused: target exists', (SELECT count(*) FROM pair_lines)),
  ('replace', 'overwrite', 'written', (SELECT count(*) FROM pair_lines)),
  ('add', 'append', 'written', 2 * (SELECT count(*) FROM pair_lines))
) AS r(step, mode, outcome, rows_in_target)
