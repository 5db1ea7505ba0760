"""Reports on how dirty the reading feed is and how well each meter is covered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.functions.columns import is_finite
from loadlens.operators import quality as q
from loadlens.operators import timeseries as ts
from loadlens.sources.tables import MEASURES, read_table

# Relative rank error target of the approximate quantiles (well inside one percent).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the approximate distinct count.
DISTINCT_RSD = 0.01


def reading_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter: rows, exact repeats, revised keys, late rows, missing active power, infinite rows."""
    return q.reading_quality(read_table(spark, base_dir, "readings"), MEASURES)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading day: rows, rows over an hour and over a day late, and the worst delay in seconds."""
    return q.late_arrivals(read_table(spark, base_dir, "readings"))


def meter_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter: span of its clean readings, empty hours in it, longest run of missing active power."""
    clean = ts.clean_readings(read_table(spark, base_dir, "readings"), ["meter_id"], measures=["active_power"])
    cov = q.coverage(clean, ["meter_id"])
    runs = q.longest_null_run(clean, ["meter_id"], "dt", "active_power")
    return cov.join(runs, on="meter_id", how="left").select(
        "meter_id", "first_dt", "last_dt", "n_readings", "grid_hours", "empty_hours",
        F.coalesce("longest_missing_run", F.lit(0)).cast("long").alias("longest_missing_run"))


def approx_reading_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter: exact count and approximate median and 95th percentile of finite active power.

    ``percentile_approx`` merges per-partition sketches, so a hot meter is summarised in parallel.
    """
    clean = ts.clean_readings(read_table(spark, base_dir, "readings"), ["meter_id"], measures=["active_power"])
    vals = clean.filter(is_finite("active_power"))
    pct = F.percentile_approx("active_power", [0.5, 0.95], QUANTILE_ACCURACY)
    return vals.groupBy("meter_id").agg(F.count(F.lit(1)).cast("long").alias("n"), pct.alias("_p")).select(
        "meter_id", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))


def approx_distinct_meters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading day: exact row count and an approximate count of distinct reporting meters."""
    r = read_table(spark, base_dir, "readings")
    return r.groupBy(F.to_date("dt").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.approx_count_distinct("meter_id", DISTINCT_RSD).cast("long").alias("n_meters"))
