-- Reference SQL (DuckDB, tables registered as views) for format run name.
SELECT run_id, 'Random Forest Classifier v' || CAST(version AS VARCHAR) AS canonical,
  coalesce(run_name = 'Random Forest Classifier v' || CAST(version AS VARCHAR), false) AS is_canonical
FROM (SELECT run_id, run_name, CASE WHEN starts_with(run_name, 'Random Forest Classifier') AND contains(run_name, ' v') AND regexp_matches(string_split(run_name, ' v')[-1], '^[+-]?[0-9]+$') THEN TRY_CAST(string_split(run_name, ' v')[-1] AS BIGINT) END AS version FROM runs) WHERE version IS NOT NULL
