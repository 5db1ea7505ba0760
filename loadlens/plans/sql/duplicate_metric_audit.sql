-- Reference SQL (DuckDB, tables registered as views) for duplicate metric audit.
WITH d AS (SELECT run_id, owner_type, owner_id, key, value, timestamp, step, dataset_name, dataset_digest, count(*) AS c FROM run_metrics GROUP BY ALL),
per_run AS (SELECT run_id, sum(c) AS n_rows, count(*) AS n_distinct FROM d GROUP BY run_id),
per_key AS (SELECT run_id, owner_type, owner_id, key, count(DISTINCT (value, timestamp, step)) AS t FROM d GROUP BY run_id, owner_type, owner_id, key),
keys AS (SELECT run_id, count(*) AS n_keys, count(*) FILTER (WHERE t >= 2) AS n_relogged FROM per_key GROUP BY run_id)
SELECT p.run_id, CAST(p.n_rows AS BIGINT) AS n_rows, p.n_distinct, k.n_keys, k.n_relogged FROM per_run p LEFT JOIN keys k ON k.run_id = p.run_id
