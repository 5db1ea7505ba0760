"""Record runs from a results table: one run per row, with its parent, params and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.sinks.tracking import TrackingStore
from loadlens.sources.tables import RUNS


def write_runs(results: DataFrame, store: TrackingStore) -> DataFrame:
    """Append one run per row of ``results`` with its params and tags to ``store``.

    ``results`` carries the runs columns plus ``params`` and ``tags`` maps (string to string).
    Returns the runs as written, with how many params and tags each received.
    """
    with store.together():
        batch = store.append("runs", results.select(*RUNS.fieldNames()))
        for table, column in (("run_params", "params"), ("run_tags", "tags")):
            kv = results.select("run_id", F.explode_outer(column).alias("key", "value")).filter(F.col("key").isNotNull())
            store.append(table, kv.select(F.lit("run").alias("owner_type"), F.col("run_id").alias("owner_id"), "key", "value"))
    runs = store.spark.read.schema(RUNS).parquet(batch)
    counts = [store.added(t).groupBy(F.col("owner_id").alias("run_id")).agg(F.count(F.lit(1)).alias(f"n_{c}"))
              for t, c in (("run_params", "params"), ("run_tags", "tags"))]
    out = runs
    for c in counts:
        out = out.join(c, on="run_id", how="left")
    return out.select(*RUNS.fieldNames(), F.coalesce("n_params", F.lit(0)).cast("long").alias("n_params"),
                      F.coalesce("n_tags", F.lit(0)).cast("long").alias("n_tags"))
