-- Reference SQL (DuckDB, tables registered as views) for read series.
SELECT meter_id, dt, received_at, CASE WHEN isnan(active_power) THEN NULL ELSE active_power END AS active_power, CASE WHEN isnan(reactive_power) THEN NULL ELSE reactive_power END AS reactive_power, CASE WHEN isnan(voltage) THEN NULL ELSE voltage END AS voltage, CASE WHEN isnan(sub_meter_1) THEN NULL ELSE sub_meter_1 END AS sub_meter_1, CASE WHEN isnan(sub_meter_2) THEN NULL ELSE sub_meter_2 END AS sub_meter_2, CASE WHEN isnan(sub_meter_3) THEN NULL ELSE sub_meter_3 END AS sub_meter_3 FROM readings
