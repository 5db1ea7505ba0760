-- Reference SQL (DuckDB, tables registered as views) for feature table.
SELECT sample_id, [blade_length_cm, blade_width_cm, stalk_length_cm, stalk_width_cm] AS features, label,
  CASE WHEN label IS NOT NULL THEN 'train' ELSE 'score' END AS role
FROM samples
WHERE blade_length_cm IS NOT NULL AND blade_width_cm IS NOT NULL AND stalk_length_cm IS NOT NULL AND stalk_width_cm IS NOT NULL
