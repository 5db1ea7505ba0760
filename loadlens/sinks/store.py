"""Writers for tracking tables: append logs and whole-table snapshots.

Snapshots are never updated in place: each write goes to a fresh folder under the store root and
the job continues from what was written (which also cuts the plan's lineage, so a lost executor
recomputes from the written files rather than from the raw inputs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.session import new_output_dir


def write_snapshot(spark: SparkSession, df: DataFrame, kind: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot and return it read back from storage."""
    path = out_dir or new_output_dir(spark, kind)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
