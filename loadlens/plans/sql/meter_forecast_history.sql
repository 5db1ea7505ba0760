-- Reference SQL (DuckDB, tables registered as views) for meter forecast history.
WITH tags AS (
  SELECT owner_id AS run_id, any_value(value) AS meter FROM run_tags
  WHERE owner_type = 'run' AND key = 'meter_id' GROUP BY owner_id
),
tagged AS (SELECT r.*, upper(trim(t.meter)) AS meter_id FROM runs r JOIN tags t ON t.run_id = r.run_id),
counts AS (
  SELECT meter_id, count(*) FILTER (WHERE parent_run_id IS NULL) AS n_runs,
    count(*) FILTER (WHERE parent_run_id IS NOT NULL) AS n_nested
  FROM tagged GROUP BY meter_id
),
latest AS (
  SELECT meter_id, run_id AS last_run_id, start_time AS last_start_time FROM (
    SELECT meter_id, run_id, start_time,
      row_number() OVER (PARTITION BY meter_id ORDER BY start_time DESC, run_id ASC) AS rn
    FROM tagged WHERE parent_run_id IS NULL) WHERE rn = 1
),
current_metrics AS (
  SELECT owner_id, key, value FROM (
    SELECT *, row_number() OVER (PARTITION BY owner_type, owner_id, key ORDER BY step DESC, timestamp DESC, value DESC) AS rn
    FROM run_metrics WHERE owner_type = 'run') WHERE rn = 1
)
SELECT c.meter_id, c.n_runs, c.n_nested, l.last_run_id, l.last_start_time,
  (SELECT max(value) FROM current_metrics m WHERE m.owner_id = l.last_run_id AND m.key = 'initial_rmse') AS last_initial_rmse,
  (SELECT max(value) FROM current_metrics m WHERE m.owner_id = l.last_run_id AND m.key = 'final_rmse') AS last_final_rmse
FROM counts c LEFT JOIN latest l ON l.meter_id = c.meter_id
