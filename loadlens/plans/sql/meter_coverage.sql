-- Reference SQL (DuckDB, tables registered as views) for meter coverage.
WITH clean AS (
  SELECT meter_id, dt, CASE WHEN isnan(active_power) THEN NULL ELSE active_power END AS ap FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, dt ORDER BY received_at DESC) AS rn FROM readings) WHERE rn = 1
),
runs AS (SELECT meter_id, grp, count(*) AS len FROM (
  SELECT meter_id, ap, row_number() OVER (PARTITION BY meter_id ORDER BY dt) - row_number() OVER (PARTITION BY meter_id, ap IS NULL ORDER BY dt) AS grp FROM clean
) WHERE ap IS NULL GROUP BY meter_id, grp),
longest AS (SELECT meter_id, max(len) AS longest FROM runs GROUP BY meter_id)
SELECT c.meter_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS n_readings,
  date_diff('hour', date_trunc('hour', min(dt)), date_trunc('hour', max(dt))) + 1 AS grid_hours,
  date_diff('hour', date_trunc('hour', min(dt)), date_trunc('hour', max(dt))) + 1 - count(DISTINCT date_trunc('hour', dt)) AS empty_hours,
  coalesce(any_value(l.longest), 0) AS longest_missing_run
FROM clean c LEFT JOIN longest l ON l.meter_id = c.meter_id GROUP BY c.meter_id
