"""Structured Streaming jobs over the reading feed and the metric log.

Every job reads a folder of Parquet files as a stream with a declared schema, keeps its progress
in a checkpoint folder and writes each micro-batch to a folder named after the batch id with
overwrite semantics. A batch that is replayed after a failure therefore replaces its own output,
so a stop and restart at any point neither loses nor duplicates rows.

Upserts are merge-on-read: the batches hold new row versions, and the current table is the
latest version per key over all batches (one aggregate, combined map-side).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.functions.columns import hour_floor, is_infinite, nan_to_null
from loadlens.operators.timeseries import VARIABLE_MEASURES, VARIABLES
from loadlens.session import path_exists
from loadlens.sources.tables import MEASURES, READINGS, RUN_METRICS

READING_KEY = ["meter_id", "dt"]
METRIC_KEY = ["owner_type", "owner_id", "key"]


def read_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(stream_writer, checkpoint: str, once: bool = True):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def _batch_dir(root: str, name: str, batch_id: int) -> str:
    return os.path.join(root, name, f"batch={batch_id}")


def latest_rows(df: DataFrame, key: list[str], version: list[str], columns: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``version`` columns (compared in order)."""
    rest = [c for c in columns if c not in key]
    order = [*version, *[c for c in rest if c not in version]]
    best = F.max(F.struct(*[F.col(c) for c in order]))
    agg = df.groupBy(*key).agg(best.alias("_b"))
    return agg.select(*[F.col(c) if c in key else F.col(f"_b.{c}").alias(c) for c in columns])


# ---------------------------------------------------------------------------------------------
# Reading feed -> clean table with quarantine

QUARANTINE_REASON = "infinite measure"


def _invalid(df: DataFrame):
    cond = None
    for m in MEASURES:
        cond = is_infinite(m) if cond is None else cond | is_infinite(m)
    return cond


def _ingest_batch(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        bad = _invalid(batch)
        reasons = F.concat_ws(", ", *[F.when(is_infinite(m), F.lit(m)) for m in MEASURES])
        (batch.filter(bad)
         .withColumn("reason", F.concat(F.lit(QUARANTINE_REASON + ": "), reasons))
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(_batch_dir(root, "quarantine", batch_id)))
        valid = batch.filter(~bad).select("meter_id", "dt", "received_at", *[nan_to_null(m).alias(m) for m in MEASURES])
        (latest_rows(valid, READING_KEY, ["received_at"], valid.columns)
         .write.mode("overwrite").parquet(_batch_dir(root, "changes", batch_id)))
    return handle


def ingest_readings(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None,
                    once: bool = True):
    """Stream the reading feed into ``root``: valid row versions to ``changes``, rows with an
    infinite measure (and the reason) to ``quarantine``. Progress is kept in ``root/_checkpoint``."""
    stream = read_stream(spark, source_dir, READINGS, files_per_batch)
    writer = stream.writeStream.foreachBatch(_ingest_batch(root))
    return _run(writer, os.path.join(root, "_checkpoint"), once)


def current_rows(spark: SparkSession, root: str, log: str, key: list[str], version: list[str],
                 columns: list[str]) -> DataFrame:
    """Latest version per key over a batch log, starting from its newest compaction if any.

    Batch folders are ``<root>/<log>/batch=<id>``; compactions ``<root>/<log>_compacted/upto=<id>``
    hold the current rows as of batch ``id``, so only later batches are read on top of one.
    """
    batches = spark.read.parquet(os.path.join(root, log))
    compacted_dir = os.path.join(root, f"{log}_compacted")
    if not path_exists(spark, compacted_dir):
        return latest_rows(batches, key, version, columns)
    compacted = spark.read.parquet(compacted_dir)
    upto = compacted.select(F.max("upto")).scalar()
    newest = compacted.filter(F.col("upto") == upto).select(*columns, F.lit(-1).cast("long").alias("batch"))
    later = batches.filter(F.col("batch") > upto).select(*columns, F.col("batch").cast("long"))
    return latest_rows(newest.unionByName(later), key, version, columns)


def compact(spark: SparkSession, root: str, log: str, key: list[str], version: list[str], columns: list[str]) -> str:
    """Write the current rows of a batch log as a compaction covering every batch written so far.

    Later reads start from it; the batch folders stay in place.
    """
    last = spark.read.parquet(os.path.join(root, log)).select(F.max("batch")).first()[0]
    target = os.path.join(root, f"{log}_compacted", f"upto={last}")
    current_rows(spark, root, log, key, version, columns).write.mode("overwrite").parquet(target)
    return target


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean readings: per (meter_id, dt) the valid row with the greatest received_at."""
    return current_rows(spark, root, "changes", READING_KEY, ["received_at"], READINGS.fieldNames())


def compact_clean_table(spark: SparkSession, root: str) -> str:
    return compact(spark, root, "changes", READING_KEY, ["received_at"], READINGS.fieldNames())


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "quarantine"))


# ---------------------------------------------------------------------------------------------
# Hourly means that follow late rows and corrections


def touched_means(versions: DataFrame, touched: DataFrame) -> DataFrame:
    """Means of the current readings in each of the ``touched`` hours (meter_id, hour).

    Versions, hours and means meet by meter and hour, so the readings are shuffled once.
    """
    placed = versions.withColumn("hour", hour_floor("dt")).repartition("meter_id", "hour")
    current = latest_rows(placed, ["meter_id", "hour", "dt"], ["received_at"], placed.columns)
    return current.join(touched, on=["meter_id", "hour"], how="left_semi").groupBy("meter_id", "hour").agg(
        F.count(F.lit(1)).cast("long").alias("n_readings"),
        *[nan_to_null(F.avg(m)).alias(v) for m, v in zip(VARIABLE_MEASURES, VARIABLES)])


def _hourly_batch(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("meter_id", "dt", "received_at", *[nan_to_null(m).alias(m) for m in VARIABLE_MEASURES])
        folder = _batch_dir(root, "versions", batch_id)
        rows.withColumn("day", F.to_date("dt")).write.mode("overwrite").partitionBy("day").parquet(folder)
        new = spark.read.schema(rows.schema).parquet(folder)
        touched = new.select("meter_id", hour_floor("dt").alias("hour")).distinct()
        # Re-average only the touched hours, over all versions written up to this batch.
        versions = (spark.read.parquet(os.path.join(root, "versions"))
                    .filter(F.col("batch") <= batch_id)
                    .join(new.select(F.to_date("dt").alias("day")).distinct(), on="day", how="left_semi"))
        means = touched_means(versions.select(*rows.columns), touched)
        means.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            _batch_dir(root, "hourly", batch_id))
    return handle


def hourly_means_stream(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None,
                        once: bool = True):
    """Maintain per-meter hourly means from the reading stream under ``root``.

    Each batch stores its row versions (partitioned by day) and re-averages only the hours it
    touched, from the current version of every reading in them.
    """
    stream = read_stream(spark, source_dir, READINGS, files_per_batch)
    writer = stream.writeStream.foreachBatch(_hourly_batch(root))
    return _run(writer, os.path.join(root, "_checkpoint"), once)


HOURLY_COLUMNS = ["batch_id", "meter_id", "hour", "n_readings", *VARIABLES]


def hourly_means_table(spark: SparkSession, root: str) -> DataFrame:
    """Current hourly means: per (meter_id, hour) the row written by the latest batch."""
    rows = current_rows(spark, root, "hourly", ["meter_id", "hour"], ["batch_id"], HOURLY_COLUMNS)
    return rows.select(*HOURLY_COLUMNS[1:])


def compact_hourly_means(spark: SparkSession, root: str) -> str:
    return compact(spark, root, "hourly", ["meter_id", "hour"], ["batch_id"], HOURLY_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Latest value of every logged score


def latest_metrics_stream(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None,
                          once: bool = True):
    """Keep the current value per (owner_type, owner_id, key) as metric lines stream in.

    A stateful aggregation (the state store keeps the greatest (step, timestamp, value) per key)
    emits changed keys each batch; the batches are written under ``root/latest``.
    """
    stream = read_stream(spark, source_dir, RUN_METRICS, files_per_batch)
    best = stream.groupBy(*METRIC_KEY).agg(F.max(F.struct("step", "timestamp", "value")).alias("_b"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(root, "latest", batch_id))

    writer = best.writeStream.outputMode("update").foreachBatch(handle)
    return _run(writer, os.path.join(root, "_checkpoint"), once)


def latest_metrics_table(spark: SparkSession, root: str) -> DataFrame:
    """Current value per (owner_type, owner_id, key): the greatest state any batch emitted."""
    merged = current_rows(spark, root, "latest", METRIC_KEY, ["_b"], [*METRIC_KEY, "_b"])
    return merged.select(*METRIC_KEY, F.col("_b.value").alias("value"), F.col("_b.step").alias("step"),
                         F.col("_b.timestamp").alias("timestamp"))


def compact_latest_metrics(spark: SparkSession, root: str) -> str:
    return compact(spark, root, "latest", METRIC_KEY, ["_b"], [*METRIC_KEY, "_b"])
