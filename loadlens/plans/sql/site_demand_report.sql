-- Reference SQL (DuckDB, tables registered as views) for energy and joint peak load per site and local day.
WITH clean AS (
  SELECT meter_id, dt, CASE WHEN isnan(active_power) THEN NULL ELSE active_power END AS kw
  FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, dt ORDER BY received_at DESC) AS rn FROM readings)
  WHERE rn = 1
),
hourly AS (
  SELECT meter_id, date_trunc('hour', dt) AS hour, avg(kw) AS kw FROM clean GROUP BY ALL
  HAVING isfinite(avg(kw))
),
placed AS (
  SELECT h.meter_id, h.hour, h.kw, coalesce(nullif(lower(trim(m.site)), ''), 'unknown') AS site, coalesce(z.name, 'UTC') AS timezone
  FROM hourly h LEFT JOIN meters m USING (meter_id) LEFT JOIN pg_timezone_names() z ON z.name = m.timezone
),
localised AS (SELECT *, (hour AT TIME ZONE 'UTC') AT TIME ZONE timezone AS local FROM placed),
joint AS (
  SELECT site, timezone, CAST(local AS DATE) AS day, hour, local, sum(kw) AS kw FROM localised GROUP BY ALL
),
peak AS (SELECT * FROM joint QUALIFY row_number() OVER (PARTITION BY site, timezone, day ORDER BY kw DESC, hour) = 1),
energy AS (
  SELECT site, timezone, CAST(local AS DATE) AS day, count(DISTINCT meter_id) AS n_meters, sum(kw) AS energy_kwh
  FROM localised GROUP BY ALL
)
SELECT site, timezone, day, n_meters, energy_kwh, kw AS peak_kw, local AS peak_hour
FROM energy JOIN peak USING (site, timezone, day)
