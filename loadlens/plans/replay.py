"""Weekly retraining replayed over the past, with the records that the live job would have left."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.operators.replay import SCORES, replay_weeks
from loadlens.plans import forecast, series
from loadlens.sinks.store import write_snapshot
from loadlens.sinks.tracking import TrackingStore

WEEK_RUN_NAME = "Weekly forecast check"
#: Tag that names the run whose forecaster was scored.
SCORED_TAG = "forecaster_run_id"


def _run_id(job: str, kind: str, *parts: str) -> F.Column:
    return F.md5(F.concat_ws("/", F.lit(job), F.lit(kind), *parts))


def weekly_retrain_replay(spark: SparkSession, base_dir: str, store: TrackingStore | None = None,
                          now_ms: int | None = None) -> DataFrame:
    """Per meter and week: the scores of the forecaster in force, its baselines, and those of a refit.

    Every week leaves a run with its scores, and every refit a nested run with its own. The first forecaster
    is stored under the first week's run, the others under their refits' runs; each week's run has a tag that
    names the run of the forecaster it scored. The last baselines are written as a snapshot.
    """
    store = store or TrackingStore(spark, base_dir=base_dir)
    stamp = now_ms if now_ms is not None else int(time.time() * 1000)
    job = uuid.uuid4().hex
    rows = forecast.accepted_rows(forecast.split_rows(spark, base_dir))
    replayed = write_snapshot(spark, replay_weeks(rows, forecast.FEATURES, forecast.LABEL), "weekly_replay")

    refit = F.element_at(F.filter("fits", lambda fit: fit["forecaster"] > F.col("forecaster")), 1)
    weeks = replayed.withColumn("refit", F.when(F.col("flagged"), refit)).select(
        *[name for name in replayed.columns if name != "fits"], *[F.col(f"refit.{name}").alias(f"new_{name}") for name in SCORES],
        _run_id(job, "week", "meter_id", "week").alias("run_id"))
    fits = (replayed.select("meter_id", "week", F.explode("fits").alias("fit")).select("meter_id", "week", "fit.*")
            .withColumn("parent_run_id", F.when(F.col("forecaster") > 0, _run_id(job, "week", "meter_id", "week")))
            .withColumn("run_id", F.when(F.col("forecaster") > 0, _run_id(job, "refit", "meter_id", "week"))
                        .otherwise(_run_id(job, "week", "meter_id", "week"))))
    refits = fits.filter("forecaster > 0")

    experiment_id = forecast.ensure_experiment(spark, store, stamp)
    week_runs = forecast.run_rows(weeks, experiment_id, WEEK_RUN_NAME, stamp, store)
    refit_runs = forecast.run_rows(refits, experiment_id, forecast.NESTED_RUN_NAME, stamp, store)
    scored = weeks.join(fits.select("meter_id", "forecaster", F.col("run_id").alias("value")), ["meter_id", "forecaster"]).select(
        F.lit("run").alias("owner_type"), F.col("run_id").alias("owner_id"), F.lit(SCORED_TAG).alias("key"), "value")
    with store.together():
        store.append("runs", week_runs.unionByName(refit_runs))
        store.append("run_tags", forecast.tag_rows(week_runs, weeks).unionByName(forecast.tag_rows(refit_runs, refits))
                     .unionByName(scored))
        store.append("run_metrics", forecast.score_rows(weeks, "", stamp)
                     .unionByName(forecast.score_rows(fits.filter("forecaster = 0"), "initial_", stamp))
                     .unionByName(forecast.score_rows(refits, "new_", stamp)))
        forecast.save_models(fits, experiment_id, stamp, store)
    last = [F.max_by(F.coalesce(f"new_{name}", f"base_{name}"), "week").alias(name) for name in SCORES]
    write_snapshot(spark, weeks.groupBy("meter_id").agg(*last), "baselines")
    return weeks.select("meter_id", "week", "n", *SCORES, *[f"base_{name}" for name in SCORES], "flagged",
                        *[f"new_{name}" for name in SCORES])
