"""How good is last hour's mean as a forecast of this hour's, per meter, and would it trigger a refit?

The naive forecast of var1_t is var1_t_minus_1. These jobs score it on each meter's test rows,
apply the retraining gate and show the baselines a refit would write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadlens.functions.columns import is_finite
from loadlens.operators import regression as reg
from loadlens.plans import baselines, series
from loadlens.sinks.catalogue import TableCatalogue
from loadlens.sinks.store import write_snapshot


def naive_forecast_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter with prepared rows: n test pairs, rmse, mae and r2 of the last-hour forecast."""
    rows = series.prepared_split(spark, base_dir)
    scores = reg.regression_scores(rows, series.KEYS, series.TARGET, "var1_t_minus_1",
                                   where=F.col("split") == "test")
    return scores.select("meter_id", "n", "rmse", "mae", "r2")


def rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    return naive_forecast_scores(spark, base_dir).select("meter_id", "n", "rmse")


def mae(spark: SparkSession, base_dir: str) -> DataFrame:
    return naive_forecast_scores(spark, base_dir).select("meter_id", "n", "mae")


def r2_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return naive_forecast_scores(spark, base_dir).select("meter_id", "n", "r2")


def degradation_gate(spark: SparkSession, base_dir: str, catalogue: TableCatalogue | None = None) -> DataFrame:
    """Per meter: the naive scores and whether they cross the default baselines by more than
    the tolerances (rmse > 0.6, r2 < 0.75 or mae > 0.35; NULL never flags).

    With a catalogue, a meter is held against the baselines that the last update left there.
    """
    scores = naive_forecast_scores(spark, base_dir).select("meter_id", "rmse", "r2", "mae")
    return baselines.flag_degraded(scores, catalogue)


def forecast_drift_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter and ISO week (named by its Monday): finite forecast pairs and their RMSE.

    A rising error shows when a meter's pattern changes. Weeks without a finite pair have n 0.
    """
    rows = series.prepare_series(spark, base_dir)
    gap = F.when(is_finite(series.TARGET) & is_finite("var1_t_minus_1"), F.col(series.TARGET) - F.col("var1_t_minus_1"))
    return rows.groupBy("meter_id", F.to_date(F.date_trunc("week", "hour")).alias("week")).agg(
        F.count(gap).cast("long").alias("n"), F.sqrt(F.avg(gap * gap)).alias("rmse"))


def update_baselines(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     catalogue: TableCatalogue | None = None) -> DataFrame:
    """Baselines after retraining: flagged meters take their new scores (even when worse), each
    falling back to the old value where the new one is NULL; others keep theirs.

    The result is written as a new baselines snapshot and returned as read back from it. Old baselines
    are the defaults, or with a catalogue those of the run before, which the new ones then replace.
    """
    gate = write_snapshot(spark, degradation_gate(spark, base_dir, catalogue), "gate")
    return baselines.replace(gate.select("meter_id"), gate.filter("flagged"), catalogue, out_dir)


def check_finite_counts(rows: DataFrame) -> DataFrame:
    """Per meter and split: rows, rows with a non-finite lag feature, rows with a non-finite label."""
    feats_ok = None
    for c in series.LAGS:
        feats_ok = is_finite(c) if feats_ok is None else feats_ok & is_finite(c)
    return rows.groupBy("meter_id", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~feats_ok).alias("bad_features"),
        F.count_if(~is_finite(series.TARGET)).alias("bad_labels"),
    )


class NonFiniteInputError(ValueError):
    """Raised when features or labels hold NULL, NaN or infinite values."""


def raise_on_non_finite(bad_features: int | None, bad_labels: int | None) -> None:
    """Raise one error that names bad features and bad labels when there are any."""
    messages = [f"{part} hold {count} rows with NULL, NaN or infinite values"
                for part, count in (("features", bad_features), ("labels", bad_labels)) if count]
    if messages:
        raise NonFiniteInputError("; ".join(messages))


def check_finite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter and split, counts of rows with non-finite features or labels.

    The returned frame is lazy. :func:`check_finite_strict` writes it and fails the job when any
    count is non-zero; the forecast jobs instead reject only the meters with non-finite rows.
    """
    return check_finite_counts(series.prepared_split(spark, base_dir)).select(
        "meter_id", "split", F.col("n").cast("long"), F.col("bad_features").cast("long"),
        F.col("bad_labels").cast("long"))


def check_finite_strict(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-meter, per-split counts of :func:`check_finite` as a snapshot, then raise
    one error for bad features and one for bad labels when any count is non-zero.

    The totals are observed while the counts are written, so nothing is read twice. Returns the written counts when everything is finite.
    """
    totals = Observation()
    observed = check_finite(spark, base_dir).observe(totals, F.sum("bad_features").alias("features"), F.sum("bad_labels").alias("labels"))
    counts = write_snapshot(spark, observed, "finite_checks", out_dir)
    raise_on_non_finite(totals.get["features"], totals.get["labels"])
    return counts
