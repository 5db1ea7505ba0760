"""Run-history jobs: experiments, runs, logged metrics, tags and the model registry as tables.

Each public job takes a SparkSession and the folder holding the tracking tables and returns a
lazy DataFrame. Jobs that change the registry write a new snapshot under the store root and
return what was written.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.operators import history as hist
from loadlens.sinks.catalogue import TableCatalogue
from loadlens.sinks.store import write_snapshot
from loadlens.sources.tables import read_table

# Base name of versioned classifier runs: '<base> v<N>'.
CLASSIFIER_BASE = "Random Forest Classifier"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def names_frame(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "name string")


def find_experiments(spark: SparkSession, base_dir: str, names: list[str]) -> DataFrame:
    """Experiments whose name equals one of ``names`` exactly; unmatched names give nothing."""
    return hist.find_experiments(_t(spark, base_dir, "experiments"), names_frame(spark, names))


def ensure_experiments(spark: SparkSession, base_dir: str, names: list[str], now_ms: int | None = None,
                       catalogue: TableCatalogue | None = None) -> DataFrame:
    """Get or create experiments by exact name; returns one row per distinct requested name.

    Created rows go into a new experiments snapshot, which later calls start from, so a name is created
    once. Experiments that the input table has gained since then count as well.
    """
    catalogue = catalogue or TableCatalogue(spark, base_dir)
    stamp = now_ms if now_ms is not None else int(time.time() * 1000)
    answers = []

    def grown(kept: DataFrame | None) -> DataFrame | None:
        experiments = _t(spark, base_dir, "experiments")
        if kept is not None:
            experiments = kept.unionByName(experiments.join(kept, "experiment_id", "left_anti"))
        result, created = hist.ensure_experiments(experiments, names_frame(spark, names), stamp)
        answers.append(result)
        return None if created.isEmpty() else experiments.unionByName(created)

    catalogue.update("experiments", grown)
    return answers[-1]


def search_model_versions(spark: SparkSession, base_dir: str, name) -> DataFrame:
    """Every model_versions row of one registered name (a string or a scalar Column), all
    columns unchanged."""
    value = name if isinstance(name, F.Column) else F.lit(name)
    return _t(spark, base_dir, "model_versions").filter(F.col("name") == value)


def smallest_model_name(spark: SparkSession, base_dir: str):
    """The smallest registered model name in byte order, as a scalar subquery Column."""
    return _t(spark, base_dir, "model_versions").select(F.min("name")).scalar()


def list_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active runs of known experiments with their display name ('[Unnamed]' without a name tag)."""
    return hist.list_runs(_t(spark, base_dir, "runs"), _t(spark, base_dir, "experiments"),
                          _t(spark, base_dir, "run_tags"))


def latest_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current value per owner and metric key from the append-only metric log."""
    return hist.latest_metrics(_t(spark, base_dir, "run_metrics")).select(
        "owner_type", "owner_id", "key", "value", "step", "timestamp")


def assign_model_versions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register unregistered models of registered runs as new versions; writes a new
    model_versions snapshot and returns (model_id, name, version) per registration."""
    versions = _t(spark, base_dir, "model_versions")
    requests, rows = hist.assign_model_versions(_t(spark, base_dir, "models"), versions)
    snapshot = write_snapshot(spark, versions.unionByName(rows), "model_versions", out_dir)
    return snapshot.join(requests.select("model_id"), on="model_id", how="left_semi").select(
        "model_id", "name", "version")


def recent_runs(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """Each experiment's k most recent active runs with their rank."""
    return hist.recent_runs(_t(spark, base_dir, "runs"), k)


def parse_run_version(spark: SparkSession, base_dir: str, base: str = CLASSIFIER_BASE) -> DataFrame:
    """Version number of each run's name when it follows '<base> ... v<N>', else NULL."""
    return hist.run_versions(_t(spark, base_dir, "runs"), base).select("run_id", "version")


def format_run_name(spark: SparkSession, base_dir: str, base: str = CLASSIFIER_BASE) -> DataFrame:
    """Canonical versioned name of each versioned run and whether its stored name matches it."""
    return hist.canonical_names(_t(spark, base_dir, "runs"), base)


def tag_or_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's 'sys.user' tag, or 'unknown' when it has none."""
    return hist.tag_or_default(_t(spark, base_dir, "runs"), _t(spark, base_dir, "run_tags"),
                               hist.USER_TAG, "unknown", "user")


def resolve_model_uri(spark: SparkSession, base_dir: str, uris: DataFrame) -> DataFrame:
    """Resolve model addresses ('runs:/<run>/<name>', 'models:/<id>') to model and location."""
    return hist.resolve_model_uris(uris, _t(spark, base_dir, "models"))


def model_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every registered version linked to its model, run, experiment and input datasets."""
    return hist.model_lineage(_t(spark, base_dir, "model_versions"), _t(spark, base_dir, "models"),
                              _t(spark, base_dir, "run_inputs"), _t(spark, base_dir, "run_datasets"))


def transition_stages(spark: SparkSession, base_dir: str, requests: DataFrame, out_dir: str | None = None,
                      rejected_dir: str | None = None) -> DataFrame:
    """Apply stage-change requests; writes the new model_versions snapshot and the rejected
    requests as a side table, and returns every version's (name, version, current_stage)."""
    after, rejected = hist.transition_stages(_t(spark, base_dir, "model_versions"), requests)
    write_snapshot(spark, rejected, "rejected_stage_requests", rejected_dir)
    snapshot = write_snapshot(spark, after, "model_versions", out_dir)
    return snapshot.select("name", "version", "current_stage")


def run_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's start and end as timestamps and its duration in milliseconds."""
    return hist.run_times(_t(spark, base_dir, "runs"))


def decode_json_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per declared input column of each model signature."""
    return hist.signature_inputs(_t(spark, base_dir, "models"))


def check_signature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model with a signature: whether the specimens table carries its inputs."""
    samples = _t(spark, base_dir, "samples")
    return hist.check_signature(_t(spark, base_dir, "models"), samples.schema, spark)


def next_run_version(spark: SparkSession, base_dir: str, base: str = CLASSIFIER_BASE) -> DataFrame:
    """For every experiment, the next classifier run version and name."""
    return hist.next_run_version(_t(spark, base_dir, "experiments"), _t(spark, base_dir, "runs"),
                                 _t(spark, base_dir, "run_tags"), base)


def early_stopping(spark: SparkSession, base_dir: str, patience: int = 10) -> DataFrame:
    """Per run with a logged validation curve: best epoch and where patience would stop."""
    return hist.early_stopping(hist.validation_curve(_t(spark, base_dir, "run_metrics")), patience)


def experiment_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best finished run of each experiment by its current logged accuracy."""
    latest = hist.latest_metrics(_t(spark, base_dir, "run_metrics"))
    return hist.experiment_leaderboard(_t(spark, base_dir, "runs"), latest)


def stale_production_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production versions that are not their name's newest version."""
    return hist.stale_production_models(_t(spark, base_dir, "model_versions"))


def run_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment and run status: run counts and durations."""
    return hist.run_outcome_summary(_t(spark, base_dir, "runs"))


def duplicate_metric_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: how much of its metric log is repeated writes and which keys were re-logged."""
    return hist.duplicate_metric_audit(_t(spark, base_dir, "run_metrics"))


def model_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registered model name, its versions' stage changes in order of time."""
    return hist.version_stage_changes(_t(spark, base_dir, "version_snapshots"))


def promote_best_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every model version with its stage before and after each name's best one goes to Production.

    The versions with their new stages are written as a snapshot in the form of the input table.
    """
    versions = _t(spark, base_dir, "model_versions")
    promoted = write_snapshot(spark, hist.promote_best_versions(
        versions, hist.latest_metrics(_t(spark, base_dir, "run_metrics"))), "promotions")
    write_snapshot(spark, promoted.withColumn("current_stage", F.col("new_stage")).select(*versions.columns),
                   "model_versions")
    return promoted.select("name", "version", "accuracy", F.col("current_stage").alias("old_stage"), "new_stage")


METER_TAG = "meter_id"


def meter_forecast_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter named by a run's 'meter_id' tag (case and blanks normalised): its top-level and
    nested runs, its latest top-level run and that run's current initial and final RMSE."""
    runs = _t(spark, base_dir, "runs")
    tags = hist.run_tag(_t(spark, base_dir, "run_tags"), METER_TAG, "_meter")
    tagged = runs.join(tags, on="run_id", how="inner").withColumn("meter_id", F.upper(F.trim("_meter")))
    top = tagged.filter(F.col("parent_run_id").isNull())
    # Latest top-level run: greatest start_time, ties to the smaller run_id.
    latest = top.groupBy("meter_id").agg(
        F.min(F.struct((-F.col("start_time")).alias("_neg"), "run_id", "start_time")).alias("_last"))
    counts = tagged.groupBy("meter_id").agg(
        F.count_if(F.col("parent_run_id").isNull()).cast("long").alias("n_runs"),
        F.count_if(F.col("parent_run_id").isNotNull()).cast("long").alias("n_nested"))
    metrics = hist.latest_metrics(_t(spark, base_dir, "run_metrics")).filter(F.col("owner_type") == "run")
    scores = metrics.groupBy(F.col("owner_id").alias("last_run_id")).agg(
        F.max(F.when(F.col("key") == "initial_rmse", F.col("value"))).alias("last_initial_rmse"),
        F.max(F.when(F.col("key") == "final_rmse", F.col("value"))).alias("last_final_rmse"))
    out = (counts.join(latest, on="meter_id", how="left")
           .select("meter_id", "n_runs", "n_nested", F.col("_last.run_id").alias("last_run_id"),
                   F.col("_last.start_time").alias("last_start_time"))
           .join(scores, on="last_run_id", how="left"))
    return out.select("meter_id", "n_runs", "n_nested", "last_run_id", "last_start_time", "last_initial_rmse",
                      "last_final_rmse")
