-- Reference SQL (DuckDB, tables registered as views) for classification eval by run.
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
),
ll AS (
  SELECT run_id, count(*) AS n,
    avg(-ln(greatest(coalesce(CASE WHEN actual >= 0 THEN probabilities[actual + 1] END, 0), 1e-15))) AS log_loss
  FROM labelled WHERE probabilities IS NOT NULL GROUP BY run_id
),
prob_rows AS (SELECT run_id, actual, probabilities FROM labelled WHERE probabilities IS NOT NULL),
cnt AS (SELECT run_id, actual AS c, count(*) AS n_c FROM prob_rows GROUP BY run_id, actual),
tot AS (SELECT run_id, sum(n_c) AS n FROM cnt GROUP BY run_id),
pairs AS (
  SELECT a.run_id, a.c AS j, b.c AS k, a.n_c AS n_j, b.n_c AS n_k
  FROM cnt a JOIN cnt b ON a.run_id = b.run_id AND a.c < b.c
),
pair_auc AS (
  SELECT p.run_id, p.j, p.k, p.n_j, p.n_k,
    sum(CASE WHEN coalesce(x.probabilities[p.j + 1], 0) > coalesce(y.probabilities[p.j + 1], 0) THEN 1.0
             WHEN coalesce(x.probabilities[p.j + 1], 0) = coalesce(y.probabilities[p.j + 1], 0) THEN 0.5 ELSE 0.0 END) / (p.n_j * p.n_k) AS a_jk,
    sum(CASE WHEN coalesce(y.probabilities[p.k + 1], 0) > coalesce(x.probabilities[p.k + 1], 0) THEN 1.0
             WHEN coalesce(y.probabilities[p.k + 1], 0) = coalesce(x.probabilities[p.k + 1], 0) THEN 0.5 ELSE 0.0 END) / (p.n_j * p.n_k) AS a_kj
  FROM pairs p
  JOIN prob_rows x ON x.run_id = p.run_id AND x.actual = p.j
  JOIN prob_rows y ON y.run_id = p.run_id AND y.actual = p.k
  GROUP BY p.run_id, p.j, p.k, p.n_j, p.n_k
),
auc AS (
  SELECT t.run_id, CAST(t.n AS BIGINT) AS n, sum((a.a_jk + a.a_kj) / 2 * (a.n_j + a.n_k)) / sum(a.n_j + a.n_k) AS roc_auc
  FROM tot t LEFT JOIN pair_auc a ON a.run_id = t.run_id GROUP BY t.run_id, t.n
)
SELECT s.run_id, r.experiment_id, r.run_name, s.n, s.accuracy, s.precision, s.recall, s.f1, l.log_loss, a.roc_auc
FROM scores s LEFT JOIN ll l ON l.run_id = s.run_id LEFT JOIN auc a ON a.run_id = s.run_id LEFT JOIN runs r ON r.run_id = s.run_id
