-- Reference SQL (DuckDB, tables registered as views) for late arrival report.
SELECT CAST(dt AS DATE) AS day, count(*) AS n_rows, count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(dt)) > 3600000000) AS n_late_hour,
  count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(dt)) > 86400000000) AS n_late_day, max(CAST(trunc((epoch_us(received_at) - epoch_us(dt)) / 1000000.0) AS BIGINT)) AS max_delay_s
FROM readings GROUP BY CAST(dt AS DATE)
