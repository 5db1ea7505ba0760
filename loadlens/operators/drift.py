"""How far the values of one population differ from those of another, per group and feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.columns import is_finite
from loadlens.operators.running import running_sum


def _long(rows: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """One row per input row and feature; values that are not finite become NULL."""
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.when(is_finite(f), F.col(f).cast("double")).alias("value"))
                        for f in features])
    return rows.select(*keys, F.explode(entries).alias("_e")).select(*keys, "_e.feature", "_e.value")


def _shares(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per distinct value: the shares of rows at or below it and strictly below it."""
    total = counts.groupBy(*keys).agg(F.sum("n").alias("_all"))
    upto = running_sum(counts, keys, ["value"], "n", "_upto").join(total, on=keys)
    return upto.select(*keys, "value", (F.col("_upto") / F.col("_all")).alias(f"{name}_upto"),
                       ((F.col("_upto") - F.col("n")) / F.col("_all")).alias(f"{name}_below"))


def feature_drift(train: DataFrame, score: DataFrame, group: str, features: list[str]) -> DataFrame:
    """Per group of ``score`` and feature: counts, means and the Kolmogorov-Smirnov distance to all of ``train``.

    Between two neighbouring values of a group its own share is constant and the training share only
    rises, so the greatest distance lies at one of the group's values or just below it. Rows are
    counted per distinct value first, so neither a frequent value nor a large group burdens one task.
    """
    train_counts = (_long(train, [], features).filter("value is not null")
                    .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")))
    score_counts = _long(score, [group], features).groupBy(group, "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    present = score_counts.filter("value is not null")

    # Training shares are needed at the scored values too: they join the order with a count of zero.
    asked = present.select("feature", "value", F.lit(0).cast("long").alias("n"))
    both = train_counts.union(asked).groupBy("feature", "value").agg(F.sum("n").alias("n"))
    distance = (_shares(present, [group, "feature"], "score").join(_shares(both, ["feature"], "train"), on=["feature", "value"])
                .groupBy(group, "feature").agg(F.max(F.greatest(
                    F.abs(F.col("score_upto") - F.col("train_upto")),
                    F.abs(F.col("score_below") - F.col("train_below")))).alias("ks")))

    def mean(counts: DataFrame, keys: list[str], name: str, *more) -> DataFrame:
        known = F.sum(F.when(F.col("value").isNotNull(), F.col("n")))
        return counts.groupBy(*keys).agg(*more, (F.sum(F.col("value") * F.col("n")) / known).alias(name))

    missing = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_missing")
    summary = mean(score_counts, [group, "feature"], "score_mean", F.sum("n").alias("n_score"), missing)
    return (summary.join(mean(train_counts, ["feature"], "train_mean"), on="feature", how="left")
            .join(distance, on=[group, "feature"], how="left")
            .select(group, "feature", "n_score", "n_missing", "score_mean", "train_mean",
                    F.when(F.col("train_mean").isNotNull(), F.col("ks")).alias("ks")))
