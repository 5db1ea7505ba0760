-- Reference SQL (DuckDB, tables registered as views) for tag or default.
SELECT r.run_id, coalesce(t.u, 'unknown') AS user FROM runs r LEFT JOIN (SELECT owner_id AS run_id, any_value(value) AS u FROM run_tags WHERE owner_type = 'run' AND key = 'sys.user' GROUP BY owner_id) t ON t.run_id = r.run_id
