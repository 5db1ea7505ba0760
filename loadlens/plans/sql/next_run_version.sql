-- Reference SQL (DuckDB, tables registered as views) for next run version.
WITH recent AS (
  SELECT * FROM (SELECT experiment_id, run_id, row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id ASC) AS rk
  FROM runs WHERE lifecycle_stage = 'active') WHERE rk <= 100
),
named AS (SELECT r.experiment_id, CASE WHEN starts_with(coalesce(t.nm, ''), 'Random Forest Classifier') AND contains(coalesce(t.nm, ''), ' v') AND regexp_matches(string_split(coalesce(t.nm, ''), ' v')[-1], '^[+-]?[0-9]+$') THEN TRY_CAST(string_split(coalesce(t.nm, ''), ' v')[-1] AS BIGINT) END AS v FROM recent r LEFT JOIN (SELECT owner_id AS run_id, any_value(value) AS nm FROM run_tags WHERE owner_type = 'run' AND key = 'sys.runName' GROUP BY owner_id) t ON t.run_id = r.run_id),
top AS (SELECT experiment_id, max(v) AS mx FROM named GROUP BY experiment_id)
SELECT e.experiment_id, greatest(coalesce(t.mx, 0), 0) + 1 AS next_version, 'Random Forest Classifier v' || CAST(greatest(coalesce(t.mx, 0), 0) + 1 AS VARCHAR) AS next_run_name
FROM experiments e LEFT JOIN top t ON t.experiment_id = e.experiment_id
