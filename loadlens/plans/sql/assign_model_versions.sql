-- Reference SQL (DuckDB, tables registered as views) for assign model versions.
WITH run_names AS (SELECT run_id, min(name) AS name FROM model_versions GROUP BY run_id),
pending AS (SELECT m.model_id, m.creation_timestamp, n.name FROM models m JOIN run_names n ON n.run_id = m.source_run_id
  WHERE m.model_id NOT IN (SELECT model_id FROM model_versions)),
top AS (SELECT name, max(version) AS top FROM model_versions GROUP BY name)
SELECT p.model_id, p.name, coalesce(t.top, 0) + row_number() OVER (PARTITION BY p.name ORDER BY p.creation_timestamp, p.model_id) AS version
FROM pending p LEFT JOIN top t ON t.name = p.name
