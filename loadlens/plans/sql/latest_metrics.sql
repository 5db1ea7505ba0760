-- Reference SQL (DuckDB, tables registered as views) for latest metrics.
SELECT owner_type, owner_id, key, value, step, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY owner_type, owner_id, key ORDER BY step DESC, timestamp DESC, value DESC) AS rn
  FROM run_metrics) WHERE rn = 1
