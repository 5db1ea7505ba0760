"""Feed-quality measures for the meter readings: repeats, revisions, lateness, gaps and coverage.

The raw feed is shuffled once by (meter_id, dt) or (meter_id, hour): a meter that holds a third
of all rows still spreads over every task, because its readings differ in time. Per-meter results
come from small per-key partial results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions.columns import HOUR_MICROS, is_infinite, is_missing, ntz_epoch_micros

SECOND_MICROS = 1_000_000
DAY_MICROS = 24 * HOUR_MICROS


def delay_micros(received: str = "received_at", dt: str = "dt") -> Column:
    """received_at minus dt, dt read as a UTC wall-clock time, in microseconds."""
    return F.unix_micros(F.col(received)) - ntz_epoch_micros(dt)


def any_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def reading_quality(readings: DataFrame, measures: list[str]) -> DataFrame:
    """Per meter: rows, exact repeats, revised (meter, dt) keys, late rows, missing active power
    and rows with an infinite measure."""
    cols = readings.columns
    flags = {
        "_late": (delay_micros() > HOUR_MICROS).cast("long"),
        "_missing": is_missing("active_power").cast("long"),
        "_inf": any_of([is_infinite(m) for m in measures]).cast("long"),
    }
    # Identical rows share their flags, so they are counted once per distinct row and weighted.
    distinct_rows = (readings.repartition("meter_id", "dt")
                     .groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"), *[F.max(v).alias(k) for k, v in flags.items()]))
    per_key = distinct_rows.groupBy("meter_id", "dt").agg(
        F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        *[F.sum(F.col(k) * F.col("_c")).alias(k) for k in flags])
    return per_key.groupBy("meter_id").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        (F.sum("_rows") - F.sum("_distinct")).cast("long").alias("n_exact_repeats"),
        F.count_if(F.col("_distinct") >= 2).cast("long").alias("n_revised"),
        F.sum("_late").cast("long").alias("n_late"),
        F.sum("_missing").cast("long").alias("n_missing_active"),
        F.sum("_inf").cast("long").alias("n_infinite"))


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Per calendar date of dt: rows, rows over an hour and over a day late, worst delay (whole s)."""
    d = delay_micros()
    return readings.groupBy(F.to_date("dt").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(d > HOUR_MICROS).cast("long").alias("n_late_hour"),
        F.count_if(d > DAY_MICROS).cast("long").alias("n_late_day"),
        F.max((d / F.lit(SECOND_MICROS)).cast("long")).alias("max_delay_s"))


def longest_null_run(clean: DataFrame, keys: list[str], order: str, value: str, chunk: str = "hour") -> DataFrame:
    """Per series: the most consecutive rows (by ``order``) whose ``value`` is NULL, 0 if none.

    Runs are measured inside (keys, chunk) partitions; a run that crosses chunks is the trailing
    run of one chunk, the sizes of the all-NULL chunks after it and the leading run of the next
    chunk, stitched by a scan over the per-chunk summary (one row per chunk).
    """
    part = [*keys, chunk]
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = clean.select(*part, order, F.col(value).isNull().alias("_null")).withColumn(
        "_seen", F.sum(F.when(~F.col("_null"), 1).otherwise(0)).over(w))
    runs = (marked.filter("_null").groupBy(*part, "_seen").agg(F.count(F.lit(1)).alias("_len")))
    totals = marked.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"),
                                       F.sum(F.when(~F.col("_null"), 1).otherwise(0)).alias("_valid"))
    per_chunk = runs.join(totals, on=part, how="right").groupBy(*part, "_n", "_valid").agg(
        F.coalesce(F.max("_len"), F.lit(0)).alias("_inner"),
        F.coalesce(F.max(F.when(F.col("_seen") == 0, F.col("_len"))), F.lit(0)).alias("_lead"),
        F.coalesce(F.max(F.when(F.col("_seen") == F.col("_valid"), F.col("_len"))), F.lit(0)).alias("_trail"))
    # Segment s starts at the s-th chunk holding a value; all-NULL chunks extend the open segment.
    seg_w = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_chunk = per_chunk.withColumn("_seg", F.sum(F.when(F.col("_valid") > 0, 1).otherwise(0)).over(seg_w))
    has_value = F.col("_valid") > 0
    pieces = per_chunk.select(*keys, "_seg", F.when(has_value, F.col("_trail")).otherwise(F.col("_n")).alias("_len")).unionByName(
        per_chunk.filter(has_value).select(*keys, (F.col("_seg") - 1).alias("_seg"), F.col("_lead").alias("_len")))
    crossing = pieces.groupBy(*keys, "_seg").agg(F.sum("_len").alias("_run")).groupBy(*keys).agg(F.max("_run").alias("_cross"))
    inner = per_chunk.groupBy(*keys).agg(F.max("_inner").alias("_inner"))
    out = inner.join(crossing, on=keys, how="left")
    return out.select(*keys, F.greatest(F.col("_inner"), F.coalesce("_cross", F.lit(0))).cast("long").alias("longest_missing_run"))


def coverage(clean: DataFrame, keys: list[str], order: str = "dt", chunk: str = "hour") -> DataFrame:
    """Per series: first and last reading, reading count, grid hours in the span and empty hours."""
    per_hour = clean.groupBy(*keys, chunk).agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_lo"),
                                                F.max(order).alias("_hi"))
    span = per_hour.groupBy(*keys).agg(
        F.min("_lo").alias("first_dt"), F.max("_hi").alias("last_dt"), F.sum("_n").cast("long").alias("n_readings"),
        F.count(F.lit(1)).alias("_hours"), F.min(chunk).alias("_h0"), F.max(chunk).alias("_h1"))
    grid = (F.timestamp_diff("HOUR", F.col("_h0"), F.col("_h1")) + 1).cast("long")
    return span.select(*keys, "first_dt", "last_dt", "n_readings", grid.alias("grid_hours"),
                       (grid - F.col("_hours")).cast("long").alias("empty_hours"))
