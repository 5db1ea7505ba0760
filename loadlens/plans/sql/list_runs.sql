-- Reference SQL (DuckDB, tables registered as views) for list runs.
SELECT r.experiment_id, r.run_id, coalesce(t.tag, '[Unnamed]') AS run_name
FROM runs r LEFT JOIN (SELECT owner_id AS run_id, any_value(value) AS tag FROM run_tags WHERE owner_type = 'run' AND key = 'sys.runName' GROUP BY owner_id) t ON t.run_id = r.run_id
WHERE r.lifecycle_stage = 'active' AND r.experiment_id IN (SELECT experiment_id FROM experiments)
