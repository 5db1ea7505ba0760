-- Reference SQL (DuckDB, tables registered as views) for the drift of specimens still to be scored.
WITH long AS (
  UNPIVOT (SELECT lower(trim(collection)) AS collection, label IS NOT NULL AS train,
             coalesce(blade_length_cm, 'nan') AS blade_length_cm, coalesce(blade_width_cm, 'nan') AS blade_width_cm,
             coalesce(stalk_length_cm, 'nan') AS stalk_length_cm, coalesce(stalk_width_cm, 'nan') AS stalk_width_cm FROM samples)
  ON blade_length_cm, blade_width_cm, stalk_length_cm, stalk_width_cm INTO NAME feature VALUE v
),
train AS (SELECT feature, v FROM long WHERE train AND isfinite(v)),
score AS (SELECT collection, feature, v FROM long WHERE NOT train AND isfinite(v)),
points AS (SELECT DISTINCT feature, v AS x FROM long WHERE isfinite(v)),
train_share AS (
  SELECT feature, x, (SELECT count(*) FROM train t WHERE t.feature = p.feature AND t.v <= x) /
                     (SELECT count(*) FROM train t WHERE t.feature = p.feature) AS share FROM points p
),
score_share AS (
  SELECT collection, feature, x, count(*) FILTER (v <= x) / count(*) AS share FROM score JOIN points USING (feature) GROUP BY ALL
),
ks AS (
  SELECT collection, feature, max(abs(s.share - t.share)) AS ks
  FROM score_share s JOIN train_share t USING (feature, x) GROUP BY ALL
)
SELECT l.collection, l.feature, count(*) AS n_score, count(*) FILTER (NOT isfinite(v)) AS n_missing,
  avg(v) FILTER (isfinite(v)) AS score_mean, any_value(m.train_mean) AS train_mean, any_value(ks.ks) AS ks
FROM long l LEFT JOIN (SELECT feature, avg(v) AS train_mean FROM train GROUP BY feature) m USING (feature)
LEFT JOIN ks ON ks.collection = l.collection AND ks.feature = l.feature
WHERE NOT l.train GROUP BY ALL
