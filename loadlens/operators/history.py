"""Run-history analytics over the tracking tables (experiments, runs, metric log, tags, models).

Everything is a join, an aggregate or a bounded window. "Latest" and "best" picks are ``max`` or
``min`` over a struct whose fields give the ordering, so they aggregate map-side and a hot
experiment or run costs no more than a cold one. Top-k per group uses ``row_number`` with a
constant limit, which Spark plans as a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions.columns import epoch_millis_to_ts, format_run_name, is_finite, parse_run_version
from loadlens.operators.running import running_sum

RUN_NAME_TAG = "sys.runName"
USER_TAG = "sys.user"
UNNAMED = "[Unnamed]"


def run_tag(tags: DataFrame, key: str, alias: str) -> DataFrame:
    """One run tag as a column: (run_id, alias) for run-owned tags with exactly this key."""
    return (tags.filter((F.col("owner_type") == "run") & (F.col("key") == key))
            .select(F.col("owner_id").alias("run_id"), F.col("value").alias(alias))
            .dropDuplicates(["run_id"]))


def find_experiments(experiments: DataFrame, names: DataFrame) -> DataFrame:
    """Experiments whose name equals one of ``names.name`` exactly (deleted ones too)."""
    return (experiments.join(names.select("name").distinct(), on="name", how="left_semi")
            .select("experiment_id", "name", "artifact_location", "lifecycle_stage"))


def ensure_experiments(experiments: DataFrame, names: DataFrame, now_ms: int) -> tuple[DataFrame, DataFrame]:
    """Get or create experiments by exact name.

    Returns (result, created): one result row per distinct requested name with its id and
    whether it was created; ``created`` holds the new experiment rows to add to the table. New
    ids continue after the largest numeric id, in name order, so they never clash.
    """
    wanted = names.select("name").distinct()
    found = wanted.join(experiments.select("name", "experiment_id", "lifecycle_stage"), on="name", how="left")
    top = experiments.select(F.coalesce(F.max(F.col("experiment_id").try_cast("long")), F.lit(-1))).scalar()
    # Requests are a short list of names, so one ordered window over the new ones is cheap.
    rank = F.row_number().over(Window.orderBy("name"))
    new = found.filter(F.col("experiment_id").isNull()).select(
        "name", (top + rank).cast("string").alias("experiment_id"))
    created = new.select("experiment_id", "name", F.lit(None).cast("string").alias("artifact_location"),
                         F.lit("active").alias("lifecycle_stage"), F.lit(now_ms).cast("long").alias("creation_time"),
                         F.lit(now_ms).cast("long").alias("last_update_time"))
    result = (found.filter(F.col("experiment_id").isNotNull())
              .select("name", "experiment_id", "lifecycle_stage", F.lit(False).alias("created"))
              .unionByName(new.select("name", "experiment_id", F.lit("active").alias("lifecycle_stage"),
                                      F.lit(True).alias("created"))))
    return result, created


def list_runs(runs: DataFrame, experiments: DataFrame, tags: DataFrame) -> DataFrame:
    """Active runs of known experiments with their run-name tag, '[Unnamed]' when it is absent."""
    active = runs.filter(F.col("lifecycle_stage") == "active").join(
        experiments.select("experiment_id"), on="experiment_id", how="left_semi")
    named = active.join(run_tag(tags, RUN_NAME_TAG, "_tag"), on="run_id", how="left")
    return named.select("experiment_id", "run_id", F.coalesce("_tag", F.lit(UNNAMED)).alias("run_name"))


def latest_metrics(metrics: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per (owner_type, owner_id, key): the value with the greatest (step, timestamp, value).

    NaN orders above every number, as in Spark's own ordering; exact repeats change nothing.
    """
    keys = keys or ["owner_type", "owner_id", "key"]
    best = F.max(F.struct("step", "timestamp", "value")).alias("_b")
    return metrics.groupBy(*keys).agg(best).select(
        *keys, F.col("_b.value").alias("value"), F.col("_b.step").alias("step"), F.col("_b.timestamp").alias("timestamp"))


def recent_runs(runs: DataFrame, k: int = 100) -> DataFrame:
    """Each experiment's k most recent active runs (start_time descending, run_id ascending)."""
    w = Window.partitionBy("experiment_id").orderBy(F.col("start_time").desc(), F.col("run_id").asc())
    ranked = runs.filter(F.col("lifecycle_stage") == "active").withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("experiment_id", "run_id", "start_time", "rank")


def next_run_version(experiments: DataFrame, runs: DataFrame, tags: DataFrame, base: str, k: int = 100) -> DataFrame:
    """Per experiment: one more than the highest version among its k most recent runs' names.

    The limit applies before any name test; a name is the run's run-name tag ('' if absent).
    NULL if the highest version is the largest 64-bit number.
    """
    recent = recent_runs(runs, k).join(run_tag(tags, RUN_NAME_TAG, "_name"), on="run_id", how="left")
    versions = recent.select("experiment_id", parse_run_version(F.coalesce("_name", F.lit("")), base).alias("v"))
    top = versions.groupBy("experiment_id").agg(F.max("v").alias("_max"))
    out = experiments.select("experiment_id").join(top, on="experiment_id", how="left")
    nxt = F.try_add(F.greatest(F.coalesce(F.col("_max"), F.lit(0)), F.lit(0)).cast("long"), F.lit(1).cast("long"))
    return out.select("experiment_id", nxt.alias("next_version"), format_run_name(base, nxt).alias("next_run_name"))


def run_versions(runs: DataFrame, base: str) -> DataFrame:
    return runs.select("run_id", "run_name", parse_run_version("run_name", base).alias("version"))


def canonical_names(runs: DataFrame, base: str) -> DataFrame:
    v = run_versions(runs, base).filter(F.col("version").isNotNull())
    canonical = format_run_name(base, "version")
    return v.select("run_id", canonical.alias("canonical"),
                    F.coalesce(F.col("run_name") == canonical, F.lit(False)).alias("is_canonical"))


def tag_or_default(runs: DataFrame, tags: DataFrame, key: str, default: str, alias: str) -> DataFrame:
    """One row per run with the run tag ``key`` (exact), or ``default`` when it is absent."""
    t = run_tag(tags, key, "_tag")
    return runs.select("run_id").join(t, on="run_id", how="left").select(
        "run_id", F.coalesce("_tag", F.lit(default)).alias(alias))


RUNS_URI = r"^runs:/([^/]+)/(.+)$"
MODELS_URI = r"^models:/(.+)$"


def resolve_model_uris(uris: DataFrame, models: DataFrame) -> DataFrame:
    """Resolve 'runs:/<run>/<name>' (that run's newest model of that name, ties to the greater
    model_id) and 'models:/<id>' to model_id and artifact_location; NULL when nothing matches."""
    parsed = uris.select(
        "uri",
        F.when(F.col("uri").rlike(RUNS_URI), F.regexp_extract("uri", RUNS_URI, 1)).alias("_run"),
        F.when(F.col("uri").rlike(RUNS_URI), F.regexp_extract("uri", RUNS_URI, 2)).alias("_name"),
        F.when(F.col("uri").rlike(MODELS_URI), F.regexp_extract("uri", MODELS_URI, 1)).alias("_mid"))
    newest = (models.groupBy(F.col("source_run_id").alias("_run"), F.col("name").alias("_name"))
              .agg(F.max(F.struct("creation_timestamp", "model_id")).alias("_m"))
              .select("_run", "_name", F.col("_m.model_id").alias("_by_run")))
    joined = parsed.join(newest, on=["_run", "_name"], how="left")
    mid = F.coalesce(F.col("_by_run"), F.col("_mid"))
    located = joined.select("uri", mid.alias("_target"))
    m = models.select(F.col("model_id").alias("_target"), "model_id", "artifact_location")
    return located.join(m, on="_target", how="left").select("uri", "model_id", "artifact_location")


def model_lineage(versions: DataFrame, models: DataFrame, inputs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Each registered version with its model, run, experiment and input datasets."""
    m = models.select("model_id", "experiment_id", "size_bytes")
    i = inputs.select("run_id", "dataset_id", "context")
    d = datasets.select("dataset_id", "digest", "num_rows")
    out = (versions.select("name", "version", "model_id", "run_id")
           .join(m, on="model_id", how="left")
           .join(i, on="run_id", how="left")
           .join(d, on="dataset_id", how="left"))
    return out.select("name", "version", "model_id", "run_id", "experiment_id", "size_bytes", "dataset_id",
                      "context", "digest", "num_rows")


def transition_stages(versions: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply (name, version, stage) requests. Returns (versions after, rejected requests).

    A request naming an unknown (name, version) is rejected and changes nothing; versions
    without a request keep their stage (other 'Production' versions stay there).
    """
    keys = ["name", "version"]
    valid = requests.join(versions.select(*keys), on=keys, how="left_semi")
    rejected = requests.join(versions.select(*keys), on=keys, how="left_anti")
    chosen = valid.groupBy(*keys).agg(F.max("stage").alias("_stage"))
    after = versions.join(chosen, on=keys, how="left").withColumn(
        "current_stage", F.coalesce(F.col("_stage"), F.col("current_stage"))).drop("_stage")
    return after.select(*versions.columns), rejected


def assign_model_versions(models: DataFrame, versions: DataFrame, now_ms: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Register models not yet in the registry under the name of their run's versions.

    A request is a model whose id is not registered but whose source run is the run of some
    version; it takes the smallest such name. Per name, new versions follow the current highest
    in creation order (ties by model_id). Returns (requests with name and version, new rows).
    """
    run_names = versions.groupBy(F.col("run_id").alias("source_run_id")).agg(F.min("name").alias("name"))
    pending = (models.drop("name").join(versions.select("model_id"), on="model_id", how="left_anti")
               .join(run_names, on="source_run_id", how="inner"))
    top = versions.groupBy("name").agg(F.max("version").alias("_top"))
    placed = running_sum(pending.withColumn("_one", F.lit(1)), ["name"], ["creation_timestamp", "model_id"], "_one", "_place")
    numbered = (placed.join(top, on="name", how="left")
                .withColumn("version", (F.coalesce("_top", F.lit(0)) + F.col("_place")).cast("long")))
    requests = numbered.select("model_id", "name", "version")
    stamp = F.lit(now_ms).cast("long") if now_ms is not None else F.col("creation_timestamp")
    rows = numbered.select(
        "name", "version", "model_id", F.col("source_run_id").alias("run_id"), F.lit("None").alias("current_stage"),
        F.lit("READY").alias("status"), F.concat(F.lit("models:/"), F.col("model_id")).alias("source"),
        F.col("artifact_location").alias("storage_location"), stamp.alias("creation_timestamp"),
        stamp.alias("last_updated_timestamp"))
    return requests, rows


def run_times(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", epoch_millis_to_ts("start_time").alias("start_ts"),
                       epoch_millis_to_ts("end_time").alias("end_ts"),
                       (F.col("end_time") - F.col("start_time")).alias("duration_ms"))


SIGNATURE_INPUTS = "array<struct<name:string,type:string,required:boolean>>"


def signature_inputs(models: DataFrame) -> DataFrame:
    """One row per declared input of each model signature: position, name, type, required.

    The signature is a JSON object whose 'inputs' field is a JSON text of an array; invalid JSON
    at either level gives no rows.
    """
    outer = F.from_json(F.col("signature"), "inputs string")
    parsed = models.filter(F.col("signature").isNotNull()).select(
        "model_id", F.from_json(outer.inputs, SIGNATURE_INPUTS).alias("_inputs"))
    return parsed.select("model_id", F.posexplode("_inputs").alias("position", "_in")).select(
        "model_id", F.col("position").cast("int"), F.col("_in.name").alias("name"),
        F.col("_in.type").alias("type"), F.col("_in.required").alias("required"))


def check_signature(models: DataFrame, table_schema, spark) -> DataFrame:
    """Per model with a signature: input count and the required inputs the table lacks (or whose
    column is not a double where the signature declares 'double'), sorted by byte order."""
    cols = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in table_schema.fields],
                                 "_col string, _type string")
    inputs = signature_inputs(models)
    j = inputs.join(F.broadcast(cols), inputs["name"] == cols["_col"], "left")
    bad = (F.col("required") & F.col("_col").isNull()) | (
        F.col("_col").isNotNull() & (F.col("type") == "double") & (F.col("_type") != "double"))
    per_model = j.groupBy("model_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_inputs"),
        F.array_sort(F.collect_list(F.when(bad, F.col("name")))).alias("missing"))
    with_sig = models.filter(F.col("signature").isNotNull()).select("model_id")
    out = with_sig.join(per_model, on="model_id", how="left")
    missing = F.coalesce(F.col("missing"), F.array().cast("array<string>"))
    return out.select("model_id", F.coalesce("n_inputs", F.lit(0)).cast("int").alias("n_inputs"),
                      missing.alias("missing"), (F.size(missing) == 0).alias("compatible"))


def validation_curve(metrics: DataFrame, key: str = "val_loss") -> DataFrame:
    """(run_id, step, value): per run and step the value with the greatest timestamp, then value."""
    m = metrics.filter((F.col("key") == key) & (F.col("owner_type") == "run"))
    return (m.groupBy("run_id", "step").agg(F.max(F.struct("timestamp", "value")).alias("_v"))
            .select("run_id", "step", F.col("_v.value").alias("value")))


def early_stopping(curve: DataFrame, patience: int = 10, range_steps: int = 4096) -> DataFrame:
    """Best epoch, its loss and where ``patience`` epochs without improvement would stop.

    An epoch improves when its value is strictly below every earlier one (NaN never does). Long runs are
    cut into ranges of ``range_steps`` steps, which are ordered side by side; what a range needs to know of
    the earlier ones comes from one row per range.
    """
    step_range = Window.partitionBy("run_id", "_range").orderBy("step")
    earlier = step_range.rowsBetween(Window.unboundedPreceding, -1)
    upto = step_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_ranges = Window.partitionBy("run_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(~F.isnan("value"), F.col("value"))

    c = curve.withColumn("_range", F.floor(F.col("step") / range_steps))
    before = (c.groupBy("run_id", "_range").agg(F.min(known).alias("_min"), F.count(F.lit(1)).alias("_n"))
              .select("run_id", "_range", F.min("_min").over(earlier_ranges).alias("_low"),
                      F.coalesce(F.sum("_n").over(earlier_ranges), F.lit(0)).alias("_done")))
    c = (c.withColumn("_place", F.row_number().over(step_range)).withColumn("_near", F.min(known).over(earlier))
         .join(before, on=["run_id", "_range"]).withColumn("_pos", F.col("_done") + F.col("_place")))
    lowest = F.least("_low", "_near")
    c = c.withColumn("_imp", F.when(known.isNotNull() & (lowest.isNull() | (known < lowest)), F.col("_pos")))
    last = (c.groupBy("run_id", "_range").agg(F.max("_imp").alias("_last"))
            .select("run_id", "_range", F.max("_last").over(earlier_ranges).alias("_last")))
    since = F.col("_pos") - F.greatest(F.lit(0), "_last", "_recent")
    return (c.withColumn("_recent", F.max("_imp").over(upto)).join(last, on=["run_id", "_range"]).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("epochs_logged"),
        F.max(F.when(F.col("_imp").isNotNull(), F.struct("_pos", "step", "value"))).alias("_best"),
        F.min(F.when(since >= patience, F.col("step"))).alias("stopped_epoch"))
        .select("run_id", "epochs_logged", F.col("_best.step").alias("best_epoch"),
                F.col("_best.value").alias("best_val_loss"), "stopped_epoch"))


def experiment_leaderboard(runs: DataFrame, latest: DataFrame, metric: str = "accuracy") -> DataFrame:
    """Best finished active run per experiment by its current metric (NaN and NULL excluded);
    ties go to the earlier start, then the smaller run_id."""
    acc = latest.filter((F.col("owner_type") == "run") & (F.col("key") == metric)).select(
        F.col("owner_id").alias("run_id"), F.col("value").alias(metric))
    cands = (runs.filter((F.col("status") == 3) & (F.col("lifecycle_stage") == "active"))
             .join(acc, on="run_id", how="inner")
             .filter(F.col(metric).isNotNull() & ~F.isnan(metric)))
    best = F.min(F.struct((-F.col(metric)).alias("_neg"), "start_time", "run_id", "run_name", metric)).alias("_b")
    return cands.groupBy("experiment_id").agg(best, F.count(F.lit(1)).alias("n_candidates")).select(
        "experiment_id", F.col("_b.run_id").alias("run_id"), F.col("_b.run_name").alias("run_name"),
        F.col(f"_b.{metric}").alias(metric), F.col("n_candidates").cast("long"))


def stale_production_models(versions: DataFrame) -> DataFrame:
    per_name = versions.groupBy("name").agg(
        F.max("version").alias("latest_version"),
        F.count_if(F.col("current_stage") == "Production").cast("long").alias("n_production"))
    prod = versions.filter(F.col("current_stage") == "Production").select("name", "version")
    return (prod.join(per_name, on="name").filter(F.col("version") < F.col("latest_version"))
            .select("name", "version", "latest_version", "n_production"))


def run_outcome_summary(runs: DataFrame) -> DataFrame:
    d = F.col("end_time") - F.col("start_time")
    return runs.groupBy("experiment_id", "status").agg(
        F.count(F.lit(1)).cast("long").alias("n_runs"), F.count("end_time").cast("long").alias("n_ended"),
        F.avg(d).cast("double").alias("avg_duration_ms"), F.max(d).cast("long").alias("max_duration_ms"))


def duplicate_metric_audit(metrics: DataFrame) -> DataFrame:
    """Per run: rows, distinct rows, distinct (owner, key) and keys logged with two or more
    distinct (value, timestamp, step). Grouping treats NaN values as equal."""
    cols = metrics.columns
    distinct_rows = metrics.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    per_run = distinct_rows.groupBy("run_id").agg(F.sum("_c").cast("long").alias("n_rows"),
                                                  F.count(F.lit(1)).cast("long").alias("n_distinct"))
    key = ["run_id", "owner_type", "owner_id", "key"]
    triples = distinct_rows.select(*key, "value", "timestamp", "step").distinct()
    per_key = triples.groupBy(*key).agg(F.count(F.lit(1)).alias("_t"))
    keys = per_key.groupBy("run_id").agg(F.count(F.lit(1)).cast("long").alias("n_keys"),
                                         F.count_if(F.col("_t") >= 2).cast("long").alias("n_relogged"))
    return per_run.join(keys, on="run_id", how="left").select("run_id", "n_rows", "n_distinct", "n_keys", "n_relogged")


def version_stage_changes(snapshots: DataFrame) -> DataFrame:
    """Stage changes of every registered version, numbered per name, from registry snapshots.

    A version's first snapshot counts as a change from NULL; a snapshot without the version is no
    change. Only changes are ordered per name, not snapshots.
    """
    before = Window.partitionBy("name", "version").orderBy("snapshot_at")
    seen = (snapshots.select("name", "version", "snapshot_at", "current_stage").distinct()
            .withColumn("from_stage", F.lag("current_stage").over(before))
            .filter(~F.col("current_stage").eqNullSafe(F.col("from_stage"))))
    order = Window.partitionBy("name").orderBy("snapshot_at", "version")
    return seen.select("name", F.row_number().over(order).cast("long").alias("change_no"), "version", "from_stage",
                       F.col("current_stage").alias("to_stage"), F.col("snapshot_at").alias("changed_at"))


def promote_best_versions(versions: DataFrame, latest: DataFrame) -> DataFrame:
    """``versions`` with each one's current accuracy and its stage after promotion (``new_stage``).

    Per name, the most accurate ready version that is not archived goes to Production (ties to the
    higher version) and the others in Production are archived. Names without such a version keep
    their stages. One aggregate finds the winners, so a name with many versions is no hot group.
    """
    finite = (latest.filter((F.col("owner_type") == "model") & (F.col("key") == "accuracy") & is_finite("value"))
              .select(F.col("owner_id").alias("model_id"), F.col("value").alias("accuracy")))
    scored = versions.join(finite, on="model_id", how="left")
    ready = (F.col("status") == "READY") & (F.col("current_stage") != "Archived") & F.col("accuracy").isNotNull()
    winners = scored.filter(ready).groupBy("name").agg(F.max(F.struct("accuracy", "version"))["version"].alias("_winner"))
    stage = (F.when(F.col("version") == F.col("_winner"), F.lit("Production"))
             .when(F.col("_winner").isNotNull() & (F.col("current_stage") == "Production"), F.lit("Archived"))
             .otherwise(F.col("current_stage")))
    return scored.join(winners, on="name", how="left").withColumn("new_stage", stage).drop("_winner")
