-- Reference SQL (DuckDB, tables registered as views) for promoting each name's best version.
WITH latest AS (
  SELECT owner_id, value FROM (
    SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY step DESC, timestamp DESC, value DESC) AS rn
    FROM run_metrics WHERE owner_type = 'model' AND key = 'accuracy') WHERE rn = 1 AND isfinite(value)
),
scored AS (SELECT v.*, l.value AS accuracy FROM model_versions v LEFT JOIN latest l ON l.owner_id = v.model_id),
winners AS (
  SELECT DISTINCT ON (name) name, version AS winner FROM scored
  WHERE status = 'READY' AND current_stage <> 'Archived' AND accuracy IS NOT NULL
  ORDER BY name, accuracy DESC, version DESC
)
SELECT s.name, s.version, s.accuracy, s.current_stage AS old_stage,
  CASE WHEN s.version = w.winner THEN 'Production'
       WHEN w.winner IS NOT NULL AND s.current_stage = 'Production' THEN 'Archived' ELSE s.current_stage END AS new_stage
FROM scored s LEFT JOIN winners w ON w.name = s.name
