-- Reference SQL (DuckDB, tables registered as views) for check signature.
WITH decoded AS (
  SELECT model_id, unnest(range(len(inputs))) AS position, inputs FROM (
    SELECT model_id, from_json(json_extract_string(signature, '$.inputs'), '[{"name": "VARCHAR", "type": "VARCHAR", "required": "BOOLEAN"}]') AS inputs
    FROM models WHERE signature IS NOT NULL AND json_valid(signature)
      AND json_valid(json_extract_string(signature, '$.inputs'))) WHERE inputs IS NOT NULL
),
inputs AS (SELECT model_id, CAST(position AS INTEGER) AS position, inputs[position + 1].name AS name,
  inputs[position + 1].type AS type, inputs[position + 1].required AS required FROM decoded)
,
cols AS (SELECT column_name AS col, column_type AS typ FROM (DESCRIBE samples)),
flags AS (SELECT i.model_id, i.name, (i.required AND c.col IS NULL) OR (c.col IS NOT NULL AND i.type = 'double' AND c.typ <> 'DOUBLE') AS bad
  FROM inputs i LEFT JOIN cols c ON c.col = i.name),
per_model AS (SELECT model_id, CAST(count(*) AS INTEGER) AS n_inputs, list_sort(list(name) FILTER (WHERE bad)) AS missing FROM flags GROUP BY model_id)
SELECT m.model_id, coalesce(p.n_inputs, 0) AS n_inputs, coalesce(p.missing, []::VARCHAR[]) AS missing,
  len(coalesce(p.missing, []::VARCHAR[])) = 0 AS compatible
FROM models m LEFT JOIN per_model p ON p.model_id = m.model_id WHERE m.signature IS NOT NULL
