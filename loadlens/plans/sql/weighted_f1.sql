-- Reference SQL (DuckDB, tables registered as views) for weighted f1.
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
),
support AS (
  SELECT run_id, c, sum(s) AS s, sum(p) AS p, sum(tp) AS tp FROM (
    SELECT run_id, actual AS c, n_cell AS s, 0 AS p, CASE WHEN actual = predicted THEN n_cell ELSE 0 END AS tp FROM confusion
    UNION ALL
    SELECT run_id, predicted AS c, 0 AS s, n_cell AS p, 0 AS tp FROM confusion
  ) u GROUP BY run_id, c
),
scores AS (
  SELECT run_id, CAST(sum(s) AS BIGINT) AS n,
    sum(tp) / sum(s) AS accuracy,
    sum(s * CASE WHEN p = 0 THEN 0 ELSE tp / p END) / sum(s) AS precision,
    sum(s * CASE WHEN s = 0 THEN 0 ELSE tp / s END) / sum(s) AS recall,
    sum(s * CASE WHEN s + p = 0 THEN 0 ELSE 2 * tp / (s + p) END) / sum(s) AS f1
  FROM support GROUP BY run_id HAVING sum(s) > 0
)
SELECT run_id, n, f1 FROM scores
