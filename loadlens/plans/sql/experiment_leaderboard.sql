-- Reference SQL (DuckDB, tables registered as views) for experiment leaderboard.
WITH latest AS (
  SELECT owner_id AS run_id, value FROM (
    SELECT *, row_number() OVER (PARTITION BY owner_type, owner_id, key ORDER BY step DESC, timestamp DESC, value DESC) AS rn
    FROM run_metrics WHERE owner_type = 'run' AND key = 'accuracy') WHERE rn = 1
),
cands AS (SELECT r.experiment_id, r.run_id, r.run_name, r.start_time, l.value AS accuracy FROM runs r JOIN latest l ON l.run_id = r.run_id
  WHERE r.status = 3 AND r.lifecycle_stage = 'active' AND l.value IS NOT NULL AND NOT isnan(l.value))
SELECT experiment_id, run_id, run_name, accuracy, n_candidates FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY accuracy DESC, start_time ASC, run_id ASC) AS rn,
    count(*) OVER (PARTITION BY experiment_id) AS n_candidates FROM cands) WHERE rn = 1
