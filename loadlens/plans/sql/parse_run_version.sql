-- Reference SQL (DuckDB, tables registered as views) for parse run version.
SELECT run_id, CASE WHEN starts_with(run_name, 'Random Forest Classifier') AND contains(run_name, ' v') AND regexp_matches(string_split(run_name, ' v')[-1], '^[+-]?[0-9]+$') THEN TRY_CAST(string_split(run_name, ' v')[-1] AS BIGINT) END AS version FROM runs
