-- Reference SQL (DuckDB, tables registered as views) for align features labels.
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
pos AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY dt) AS i FROM clean),
nb AS (
  SELECT *,
    last_value(CASE WHEN var1 IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_var1,
    last_value(var1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS va_var1,
    first_value(CASE WHEN var1 IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_var1,
    first_value(var1 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS vb_var1,
    last_value(CASE WHEN var2 IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_var2,
    last_value(var2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS va_var2,
    first_value(CASE WHEN var2 IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_var2,
    first_value(var2 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS vb_var2,
    last_value(CASE WHEN var3 IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_var3,
    last_value(var3 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS va_var3,
    first_value(CASE WHEN var3 IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_var3,
    first_value(var3 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS vb_var3,
    last_value(CASE WHEN var4 IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_var4,
    last_value(var4 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS va_var4,
    first_value(CASE WHEN var4 IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_var4,
    first_value(var4 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS vb_var4,
    last_value(CASE WHEN var5 IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_var5,
    last_value(var5 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS va_var5,
    first_value(CASE WHEN var5 IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_var5,
    first_value(var5 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS vb_var5,
    last_value(CASE WHEN var6 IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_var6,
    last_value(var6 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS va_var6,
    first_value(CASE WHEN var6 IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_var6,
    first_value(var6 IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS vb_var6
  FROM pos
),
interp AS (
  SELECT meter_id, dt,
    CASE WHEN isnan((CASE WHEN var1 IS NOT NULL THEN var1 WHEN a_var1 IS NULL OR i - a_var1 > 10 THEN NULL WHEN b_var1 IS NULL THEN va_var1 ELSE va_var1 + (vb_var1 - va_var1) * (i - a_var1) / (b_var1 - a_var1) END)) THEN NULL ELSE (CASE WHEN var1 IS NOT NULL THEN var1 WHEN a_var1 IS NULL OR i - a_var1 > 10 THEN NULL WHEN b_var1 IS NULL THEN va_var1 ELSE va_var1 + (vb_var1 - va_var1) * (i - a_var1) / (b_var1 - a_var1) END) END AS var1,
    CASE WHEN isnan((CASE WHEN var2 IS NOT NULL THEN var2 WHEN a_var2 IS NULL OR i - a_var2 > 10 THEN NULL WHEN b_var2 IS NULL THEN va_var2 ELSE va_var2 + (vb_var2 - va_var2) * (i - a_var2) / (b_var2 - a_var2) END)) THEN NULL ELSE (CASE WHEN var2 IS NOT NULL THEN var2 WHEN a_var2 IS NULL OR i - a_var2 > 10 THEN NULL WHEN b_var2 IS NULL THEN va_var2 ELSE va_var2 + (vb_var2 - va_var2) * (i - a_var2) / (b_var2 - a_var2) END) END AS var2,
    CASE WHEN isnan((CASE WHEN var3 IS NOT NULL THEN var3 WHEN a_var3 IS NULL OR i - a_var3 > 10 THEN NULL WHEN b_var3 IS NULL THEN va_var3 ELSE va_var3 + (vb_var3 - va_var3) * (i - a_var3) / (b_var3 - a_var3) END)) THEN NULL ELSE (CASE WHEN var3 IS NOT NULL THEN var3 WHEN a_var3 IS NULL OR i - a_var3 > 10 THEN NULL WHEN b_var3 IS NULL THEN va_var3 ELSE va_var3 + (vb_var3 - va_var3) * (i - a_var3) / (b_var3 - a_var3) END) END AS var3,
    CASE WHEN isnan((CASE WHEN var4 IS NOT NULL THEN var4 WHEN a_var4 IS NULL OR i - a_var4 > 10 THEN NULL WHEN b_var4 IS NULL THEN va_var4 ELSE va_var4 + (vb_var4 - va_var4) * (i - a_var4) / (b_var4 - a_var4) END)) THEN NULL ELSE (CASE WHEN var4 IS NOT NULL THEN var4 WHEN a_var4 IS NULL OR i - a_var4 > 10 THEN NULL WHEN b_var4 IS NULL THEN va_var4 ELSE va_var4 + (vb_var4 - va_var4) * (i - a_var4) / (b_var4 - a_var4) END) END AS var4,
    CASE WHEN isnan((CASE WHEN var5 IS NOT NULL THEN var5 WHEN a_var5 IS NULL OR i - a_var5 > 10 THEN NULL WHEN b_var5 IS NULL THEN va_var5 ELSE va_var5 + (vb_var5 - va_var5) * (i - a_var5) / (b_var5 - a_var5) END)) THEN NULL ELSE (CASE WHEN var5 IS NOT NULL THEN var5 WHEN a_var5 IS NULL OR i - a_var5 > 10 THEN NULL WHEN b_var5 IS NULL THEN va_var5 ELSE va_var5 + (vb_var5 - va_var5) * (i - a_var5) / (b_var5 - a_var5) END) END AS var5,
    CASE WHEN isnan((CASE WHEN var6 IS NOT NULL THEN var6 WHEN a_var6 IS NULL OR i - a_var6 > 10 THEN NULL WHEN b_var6 IS NULL THEN va_var6 ELSE va_var6 + (vb_var6 - va_var6) * (i - a_var6) / (b_var6 - a_var6) END)) THEN NULL ELSE (CASE WHEN var6 IS NOT NULL THEN var6 WHEN a_var6 IS NULL OR i - a_var6 > 10 THEN NULL WHEN b_var6 IS NULL THEN va_var6 ELSE va_var6 + (vb_var6 - va_var6) * (i - a_var6) / (b_var6 - a_var6) END) END AS var6
  FROM nb
),
hourly AS (
  SELECT meter_id, date_trunc('hour', dt) AS hour,
    CASE WHEN isnan(avg(var1)) THEN NULL ELSE avg(var1) END AS var1,
    CASE WHEN isnan(avg(var2)) THEN NULL ELSE avg(var2) END AS var2,
    CASE WHEN isnan(avg(var3)) THEN NULL ELSE avg(var3) END AS var3,
    CASE WHEN isnan(avg(var4)) THEN NULL ELSE avg(var4) END AS var4,
    CASE WHEN isnan(avg(var5)) THEN NULL ELSE avg(var5) END AS var5,
    CASE WHEN isnan(avg(var6)) THEN NULL ELSE avg(var6) END AS var6
  FROM interp GROUP BY meter_id, date_trunc('hour', dt)
),
span AS (SELECT meter_id, min(hour) AS lo, max(hour) AS hi FROM hourly GROUP BY meter_id),
grid AS (SELECT meter_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM span),
resampled AS (SELECT g.meter_id, g.hour, h.var1, h.var2, h.var3, h.var4, h.var5, h.var6 FROM grid g LEFT JOIN hourly h ON g.meter_id = h.meter_id AND g.hour = h.hour),
framed AS (
  SELECT meter_id, hour,
    lag(var1) OVER w AS var1_t_minus_1,
    lag(var2) OVER w AS var2_t_minus_1,
    lag(var3) OVER w AS var3_t_minus_1,
    lag(var4) OVER w AS var4_t_minus_1,
    lag(var5) OVER w AS var5_t_minus_1,
    lag(var6) OVER w AS var6_t_minus_1,
    var1 AS var1_t,
    var2 AS var2_t,
    var3 AS var3_t,
    var4 AS var4_t,
    var5 AS var5_t,
    var6 AS var6_t,
    lead(var1) OVER w AS var1_t_plus_1,
    lead(var2) OVER w AS var2_t_plus_1,
    lead(var3) OVER w AS var3_t_plus_1,
    lead(var4) OVER w AS var4_t_plus_1,
    lead(var5) OVER w AS var5_t_plus_1,
    lead(var6) OVER w AS var6_t_plus_1
  FROM resampled WINDOW w AS (PARTITION BY meter_id ORDER BY hour)
),
prepared AS (
  SELECT meter_id, hour, var1_t_minus_1, var2_t_minus_1, var3_t_minus_1, var4_t_minus_1, var5_t_minus_1, var6_t_minus_1, var1_t FROM framed
  WHERE var1_t_minus_1 IS NOT NULL AND var2_t_minus_1 IS NOT NULL AND var3_t_minus_1 IS NOT NULL AND var4_t_minus_1 IS NOT NULL AND var5_t_minus_1 IS NOT NULL AND var6_t_minus_1 IS NOT NULL AND var1_t IS NOT NULL AND var2_t IS NOT NULL AND var3_t IS NOT NULL AND var4_t IS NOT NULL AND var5_t IS NOT NULL AND var6_t IS NOT NULL
),
split AS (
  SELECT *, CASE WHEN 10 * row_number() OVER (PARTITION BY meter_id ORDER BY hour) > 7 * count(*) OVER (PARTITION BY meter_id) THEN 'test' ELSE 'train' END AS split FROM prepared
)
SELECT f.meter_id, f.hour, f.features, l.label FROM (SELECT meter_id, hour, [var1_t_minus_1, var2_t_minus_1, var3_t_minus_1, var4_t_minus_1, var5_t_minus_1, var6_t_minus_1] AS features FROM split WHERE split = 'train') f JOIN (SELECT meter_id, hour, var1_t AS label FROM split) l ON f.meter_id = l.meter_id AND f.hour = l.hour
