-- Reference SQL (DuckDB, tables registered as views) for early stopping.
WITH curve AS (
  SELECT run_id, step, value FROM (
    SELECT run_id, step, value, row_number() OVER (PARTITION BY run_id, step ORDER BY timestamp DESC, value DESC) AS rn
    FROM run_metrics WHERE key = 'val_loss' AND owner_type = 'run') WHERE rn = 1
),
pos AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY step) AS p,
  min(CASE WHEN NOT isnan(value) THEN value END) OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min FROM curve),
imp AS (SELECT *, NOT isnan(value) AND (prev_min IS NULL OR value < prev_min) AS improves FROM pos),
gap AS (SELECT *, coalesce(max(CASE WHEN improves THEN p END) OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_imp FROM imp)
SELECT run_id, count(*) AS epochs_logged, arg_max(step, p) FILTER (WHERE improves) AS best_epoch,
  arg_max(value, p) FILTER (WHERE improves) AS best_val_loss, min(step) FILTER (WHERE p - last_imp >= 10) AS stopped_epoch
FROM gap GROUP BY run_id
