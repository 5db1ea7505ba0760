-- Reference SQL (DuckDB, tables registered as views) for reading quality report.
WITH d AS (SELECT meter_id, dt, received_at, active_power, reactive_power, voltage, global_intensity, sub_meter_1, sub_meter_2, sub_meter_3, count(*) AS c FROM readings GROUP BY ALL),
k AS (SELECT meter_id, dt, count(*) AS nd FROM d GROUP BY meter_id, dt)
SELECT r.meter_id, count(*) AS n_rows,
  count(*) - (SELECT count(*) FROM d WHERE d.meter_id = r.meter_id) AS n_exact_repeats,
  (SELECT count(*) FROM k WHERE k.meter_id = r.meter_id AND nd >= 2) AS n_revised,
  count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(dt)) > 3600000000) AS n_late,
  count(*) FILTER (WHERE active_power IS NULL OR isnan(active_power)) AS n_missing_active,
  count(*) FILTER (WHERE coalesce(isinf(active_power), false) OR coalesce(isinf(reactive_power), false) OR coalesce(isinf(voltage), false) OR coalesce(isinf(global_intensity), false) OR coalesce(isinf(sub_meter_1), false) OR coalesce(isinf(sub_meter_2), false) OR coalesce(isinf(sub_meter_3), false)) AS n_infinite
FROM readings r GROUP BY r.meter_id
