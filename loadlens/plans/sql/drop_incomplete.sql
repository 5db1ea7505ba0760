-- Reference SQL (DuckDB, tables registered as views) for drop incomplete.
WITH clean AS (
  SELECT meter_id, dt,
    CASE WHEN isnan(active_power) THEN NULL ELSE active_power END AS var1,
    CASE WHEN isnan(reactive_power) THEN NULL ELSE reactive_power END AS var2,
    CASE WHEN isnan(voltage) THEN NULL ELSE voltage END AS var3,
    CASE WHEN isnan(sub_meter_1) THEN NULL ELSE sub_meter_1 END AS var4,
    CASE WHEN isnan(sub_meter_2) THEN NULL ELSE sub_meter_2 END AS var5,
    CASE WHEN isnan(sub_meter_3) THEN NULL ELSE sub_meter_3 END AS var6
  FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, dt ORDER BY received_at DESC) AS rn FROM readings)
  WHERE rn = 1
),
hourly AS (
  SELECT meter_id, date_trunc('hour', dt) AS hour,
    CASE WHEN isnan(avg(var1)) THEN NULL ELSE avg(var1) END AS var1,
    CASE WHEN isnan(avg(var2)) THEN NULL ELSE avg(var2) END AS var2,
    CASE WHEN isnan(avg(var3)) THEN NULL ELSE avg(var3) END AS var3,
    CASE WHEN isnan(avg(var4)) THEN NULL ELSE avg(var4) END AS var4,
    CASE WHEN isnan(avg(var5)) THEN NULL ELSE avg(var5) END AS var5,
    CASE WHEN isnan(avg(var6)) THEN NULL ELSE avg(var6) END AS var6
  FROM clean GROUP BY meter_id, date_trunc('hour', dt)
),
span AS (SELECT meter_id, min(hour) AS lo, max(hour) AS hi FROM hourly GROUP BY meter_id),
grid AS (SELECT meter_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM span),
resampled AS (SELECT g.meter_id, g.hour, h.var1, h.var2, h.var3, h.var4, h.var5, h.var6 FROM grid g LEFT JOIN hourly h ON g.meter_id = h.meter_id AND g.hour = h.hour)
SELECT meter_id, hour, var1, var2, var3, var4, var5, var6 FROM resampled WHERE var1 IS NOT NULL AND var2 IS NOT NULL AND var3 IS NOT NULL AND var4 IS NOT NULL AND var5 IS NOT NULL AND var6 IS NOT NULL
