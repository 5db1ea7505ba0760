-- Reference SQL (DuckDB, tables registered as views) for model lineage.
SELECT v.name, v.version, v.model_id, v.run_id, m.experiment_id, m.size_bytes, i.dataset_id, i.context, d.digest, d.num_rows
FROM model_versions v LEFT JOIN models m ON m.model_id = v.model_id
LEFT JOIN run_inputs i ON i.run_id = v.run_id LEFT JOIN run_datasets d ON d.dataset_id = i.dataset_id
