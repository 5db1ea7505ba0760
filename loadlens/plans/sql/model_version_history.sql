-- Stage changes per registered model name, from registry snapshots.
WITH seen AS (
  SELECT *, lag(current_stage) OVER (PARTITION BY name, version ORDER BY snapshot_at) AS from_stage
  FROM (SELECT DISTINCT name, version, snapshot_at, current_stage FROM version_snapshots)
)
SELECT name, row_number() OVER (PARTITION BY name ORDER BY snapshot_at, version) AS change_no, version, from_stage,
  current_stage AS to_stage, snapshot_at AS changed_at
FROM seen WHERE current_stage IS DISTINCT FROM from_stage
