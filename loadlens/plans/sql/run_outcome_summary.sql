-- Reference SQL (DuckDB, tables registered as views) for run outcome summary.
SELECT experiment_id, status, count(*) AS n_runs, count(end_time) AS n_ended,
  avg(end_time - start_time) AS avg_duration_ms, max(end_time - start_time) AS max_duration_ms
FROM runs GROUP BY experiment_id, status
