-- Reference SQL (DuckDB, tables registered as views) for recent runs.
SELECT experiment_id, run_id, start_time, CAST(rank AS INTEGER) AS rank FROM (
  SELECT experiment_id, run_id, start_time, row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id ASC) AS rank
  FROM runs WHERE lifecycle_stage = 'active') WHERE rank <= 100
