-- Reference SQL (DuckDB, tables registered as views) for exclude columns.
SELECT meter_id, dt, received_at, active_power, reactive_power, voltage, sub_meter_1, sub_meter_2, sub_meter_3 FROM readings
