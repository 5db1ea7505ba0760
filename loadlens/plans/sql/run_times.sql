-- Reference SQL (DuckDB, tables registered as views) for run times.
SELECT run_id, make_timestamp(start_time * 1000) AS start_ts, make_timestamp(end_time * 1000) AS end_ts,
  end_time - start_time AS duration_ms FROM runs
