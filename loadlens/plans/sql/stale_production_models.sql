-- Reference SQL (DuckDB, tables registered as views) for stale production models.
SELECT v.name, v.version, s.latest_version, s.n_production FROM model_versions v
JOIN (SELECT name, max(version) AS latest_version, count(*) FILTER (WHERE current_stage = 'Production') AS n_production FROM model_versions GROUP BY name) s
  ON s.name = v.name WHERE v.current_stage = 'Production' AND v.version < s.latest_version
