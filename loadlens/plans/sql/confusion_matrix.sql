-- Reference SQL (DuckDB, tables registered as views) for confusion matrix.
WITH labelled AS (
  SELECT DISTINCT ON (p.run_id, p.sample_id) p.run_id, p.sample_id, p.predicted, p.probabilities, s.label AS actual
  FROM class_predictions p JOIN samples s ON p.sample_id = s.sample_id
  WHERE s.label IS NOT NULL
),
cells AS (SELECT run_id, actual, predicted, count(*) AS n_cell FROM labelled GROUP BY run_id, actual, predicted),
classes AS (SELECT run_id, actual AS c FROM cells UNION SELECT run_id, predicted AS c FROM cells),
confusion AS (
  SELECT g.run_id, g.actual, g.predicted, coalesce(c.n_cell, 0) AS n_cell
  FROM (SELECT a.run_id, a.c AS actual, b.c AS predicted FROM classes a JOIN classes b ON a.run_id = b.run_id) g
  LEFT JOIN cells c ON c.run_id = g.run_id AND c.actual = g.actual AND c.predicted = g.predicted
)
SELECT run_id, actual, predicted, CAST(n_cell AS BIGINT) AS n_cell FROM confusion
