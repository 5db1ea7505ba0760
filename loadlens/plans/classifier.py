"""The species classifier: split labelled specimens, fit a forest, score, record and reuse it.

The heavy work is Spark's: the split is a hash ranking, the fit MLlib's distributed tree
induction, scoring a ``transform`` and every score an aggregate. The driver only orchestrates
and reads back one-row results (an experiment id, a run name, a score row).
"""

from __future__ import annotations

import json
import time
import uuid
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.operators import classification as cls
from loadlens.operators import forest as rf
from loadlens.operators import history as hist
from loadlens.operators.demand import normal_name
from loadlens.operators.drift import feature_drift
from loadlens.operators.splits import exact_folds, exact_random_split, multiset_digest
from loadlens.plans.history import CLASSIFIER_BASE
from loadlens.sinks.store import write_snapshot
from loadlens.sinks.tracking import TrackingStore
from loadlens.sources.tables import SCHEMAS, read_table, table_path

EXPERIMENT_NAME = "Random Forest Classifier"
NUM_TREES = 80
SEED = 42
#: Forest sizes to choose from, and the folds of the cross-validation that chooses.
TREE_COUNTS = (80, 100)
FOLDS = 5
#: Forests that tuning fits side by side; the driver holds each of them whole.
FITS_AT_ONCE = 2
MODEL_NAME = "model"


def labelled_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Specimens with a label and all four measurements."""
    s = read_table(spark, base_dir, "samples")
    return rf.complete_features(s.filter(F.col("label").isNotNull()))


def split_samples(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Labelled specimens with 'train' or 'test': exactly ceil(0.3 n) test rows, seeded by id."""
    return exact_random_split(labelled_samples(spark, base_dir), "sample_id", 3, 10, seed)


def random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per labelled specimen with complete measurements: its split, 30% test, seed 42."""
    return split_samples(spark, base_dir).select("sample_id", "split")


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Specimens with complete measurements as a feature array, label and role (train/score)."""
    s = rf.complete_features(read_table(spark, base_dir, "samples"))
    return s.select("sample_id", F.array(*rf.FEATURES).alias("features"), "label",
                    F.when(F.col("label").isNotNull(), F.lit("train")).otherwise(F.lit("score")).alias("role"))


def dataset_columns():
    """Column specs of the feature rows: name, type 'double', required."""
    return F.array(*[F.struct(F.lit(c).alias("name"), F.lit("double").alias("type"),
                              F.lit(True).alias("required")) for c in rf.FEATURES])


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per split: rows, cells, column specs and an order-independent digest of the feature rows."""
    return split_profile(split_samples(spark, base_dir))


def split_profile(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("split").agg(F.count(F.lit(1)).cast("long").alias("num_rows"))
    digests = multiset_digest(rows, rf.FEATURES, ["split"])
    return counts.join(digests, on="split").select(
        "split", "num_rows", (F.col("num_rows") * len(rf.FEATURES)).cast("long").alias("num_elements"),
        dataset_columns().alias("columns"), "digest")


def fitted_forest(spark: SparkSession, base_dir: str, num_trees: int = NUM_TREES, seed: int = SEED):
    """(split rows, fitted model) for the standard split and forest settings."""
    rows = split_samples(spark, base_dir, seed)
    model = rf.fit_forest(rows.filter(F.col("split") == "train"), num_trees, seed)
    return rows, model


def fit_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the 80-tree forest on the training split; report its size and test accuracy."""
    rows, model = fitted_forest(spark, base_dir)
    scored = rf.predict(model, rows, ["split", "label"])
    return scored.agg(
        F.lit(model.stages[-1].getNumTrees).cast("int").alias("num_trees"),
        F.count_if(F.col("split") == "train").cast("long").alias("n_train"),
        F.avg(F.when(F.col("split") == "test", (F.col("prediction") == F.col("label")).cast("double")))
        .alias("test_accuracy"))


def predict_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class and class probabilities for every specimen with complete measurements."""
    _, model = fitted_forest(spark, base_dir)
    rows = rf.complete_features(read_table(spark, base_dir, "samples"))
    return rf.predict(model, rows, ["sample_id"])


def model_scores(scored: DataFrame) -> DataFrame:
    """Weighted scores, log loss and AUC of one model's predictions (columns label, prediction,
    probability) as a single row."""
    rows = scored.select(F.lit("model").alias("_m"), F.col("label").alias("actual"),
                         F.col("prediction").alias("predicted"), F.col("probability").alias("probabilities"))
    weighted = cls.weighted_scores(cls.confusion_counts(rows, ["_m"]), ["_m"])
    ll = cls.log_loss(rows, ["_m"]).select("_m", "log_loss")
    auc = cls.roc_auc_ovo(rows, ["_m"]).select("_m", "roc_auc")
    return weighted.join(ll, on="_m", how="left").join(auc, on="_m", how="left")


def training_report(spark: SparkSession, base_dir: str, store: TrackingStore | None = None,
                    run_id: str | None = None) -> DataFrame:
    """Seven training-set scores of the fitted forest; its parameters are recorded as run params."""
    rows, model = fitted_forest(spark, base_dir)
    store = store or TrackingStore(spark, base_dir=base_dir)
    run_id = run_id or uuid.uuid4().hex
    params = [("run", run_id, k, v) for k, v in rf.forest_params(model).items()]
    store.append("run_params", spark.createDataFrame(params, "owner_type string, owner_id string, key string, value string"))
    # Several scores read the predictions; stored, they cost one pass of the forest over the rows.
    scored = write_snapshot(spark, rf.predict(model, rows.filter(F.col("split") == "train"), ["label"]), "training_predictions")
    s = model_scores(scored)
    return s.select(
        F.col("accuracy").alias("training_accuracy_score"), F.col("precision").alias("training_precision_score"),
        F.col("recall").alias("training_recall_score"), F.col("f1").alias("training_f1_score"),
        F.col("log_loss").alias("training_log_loss"), F.col("roc_auc").alias("training_roc_auc"),
        F.col("accuracy").alias("training_score"))


def signature_json(features: list[str]) -> str:
    inputs = json.dumps([{"type": "double", "name": c, "required": True} for c in features])
    outputs = json.dumps([{"type": "tensor", "tensor-spec": {"dtype": "int64", "shape": [-1]}}])
    return json.dumps({"inputs": inputs, "outputs": outputs})


def save_run_model(spark: SparkSession, store: TrackingStore, model, experiment_id: str, run_id: str,
                   name: str = MODEL_NAME, now_ms: int | None = None) -> DataFrame:
    """Save a fitted model under its run and name and add it to the models table."""
    stamp = now_ms if now_ms is not None else int(time.time() * 1000)
    model_id = "m-" + uuid.uuid4().hex
    location = f"{store.artifact_dir(experiment_id, run_id)}/{name}"
    rf.save_model(model, location)
    row = [(model_id, experiment_id, run_id, name, 2, location, None, signature_json(rf.FEATURES), stamp, stamp)]
    df = spark.createDataFrame(row, SCHEMAS["models"])
    with store.together():
        store.append("models", df)
        store.append("run_outputs", spark.createDataFrame([(run_id, model_id, 0)], SCHEMAS["run_outputs"]))
    return df


def record_datasets(spark: SparkSession, store: TrackingStore, rows: DataFrame, run_id: str, source: str) -> None:
    """Name the run's training and test rows as its inputs; equal rows are the same dataset in every run."""
    profile = split_profile(rows).select(
        F.md5(F.concat(F.lit("samples/"), "digest")).alias("dataset_id"), F.lit("samples").alias("name"), "digest", "num_rows",
        "num_elements", "columns", F.lit(source).alias("source"), F.lit("parquet").alias("source_type"),
        F.when(F.col("split") == "train", "train").otherwise("eval").alias("context"), F.lit(run_id).alias("run_id"))
    profile = write_snapshot(spark, profile, "run_datasets")
    known = store.table("run_datasets").select("dataset_id")
    store.append("run_datasets", profile.dropDuplicates(["dataset_id"]).join(known, "dataset_id", "left_anti"))
    store.append("run_inputs", profile)


def classifier_experiment(spark: SparkSession, base_dir: str, store: TrackingStore | None = None,
                          run_id: str | None = None, now_ms: int | None = None) -> DataFrame:
    """Pick the next versioned run name, split, fit, score the test rows and record everything.

    Records: the experiment (created if missing), the run with params version and n_estimators
    and its name tag, its training and test rows as datasets, the four scores in the metric log, the
    confusion counts under the run's artifact location and the fitted model under the run as 'model'.
    """
    store = store or TrackingStore(spark, base_dir=base_dir)
    stamp = now_ms if now_ms is not None else int(time.time() * 1000)
    run_id = run_id or uuid.uuid4().hex

    experiments = store.table("experiments")
    names = spark.createDataFrame([(EXPERIMENT_NAME,)], "name string")
    found, created = hist.ensure_experiments(experiments, names, stamp)
    store.append("experiments", created)
    experiment_id = found.first()["experiment_id"]

    nxt = hist.next_run_version(store.table("experiments"), store.table("runs"), store.table("run_tags"),
                                CLASSIFIER_BASE).filter(F.col("experiment_id") == experiment_id).first()
    version, run_name = int(nxt["next_version"]), nxt["next_run_name"]

    rows, model = fitted_forest(spark, base_dir)
    scored = rf.predict(model, rows.filter(F.col("split") == "test"), ["label"])
    cells = cls.confusion_counts(scored.select(F.lit(run_id).alias("run_id"), F.col("label").alias("actual"),
                                               F.col("prediction").alias("predicted")), ["run_id"])
    artifacts = store.artifact_dir(experiment_id, run_id)
    cells.write.mode("overwrite").parquet(f"{artifacts}/confusion_matrix")
    cells = spark.read.parquet(f"{artifacts}/confusion_matrix")
    scores = cls.weighted_scores(cells, ["run_id"]).first()
    counts = rows.groupBy().agg(F.count_if(F.col("split") == "train").alias("tr"),
                                F.count_if(F.col("split") == "test").alias("te")).first()

    run = [(run_id, experiment_id, run_name, None, "loadlens", 3, 4, "active", artifacts, stamp, int(time.time() * 1000))]
    with store.together():
        store.append("runs", spark.createDataFrame(run, SCHEMAS["runs"]))
        store.append("run_params", spark.createDataFrame(
            [("run", run_id, "version", str(version)), ("run", run_id, "n_estimators", str(NUM_TREES))],
            SCHEMAS["run_params"]))
        store.append("run_tags", spark.createDataFrame([("run", run_id, hist.RUN_NAME_TAG, run_name)],
                                                       SCHEMAS["run_tags"]))
        metric_rows = [("run", run_id, run_id, key, float(scores[col]), stamp, 0, None, None)
                       for key, col in [("accuracy", "accuracy"), ("precision", "precision"), ("recall", "recall"),
                                        ("f1_score", "f1")]]
        store.append("run_metrics", spark.createDataFrame(metric_rows, SCHEMAS["run_metrics"]))
        record_datasets(spark, store, rows, run_id, table_path(base_dir, "samples"))
        save_run_model(spark, store, model, experiment_id, run_id, MODEL_NAME, stamp)

    out = [(experiment_id, run_name, int(counts["tr"]), int(counts["te"]), float(scores["accuracy"]),
            float(scores["precision"]), float(scores["recall"]), float(scores["f1"]))]
    return spark.createDataFrame(out, "experiment_id string, run_name string, n_train bigint, n_test bigint, "
                                      "accuracy double, precision double, recall double, f1_score double")


class UnknownModelError(LookupError):
    """Raised when a model address resolves to no stored model."""


class IncompatibleInputError(ValueError):
    """Raised when the scoring table lacks inputs the model's signature requires."""


def score_saved_model(spark: SparkSession, base_dir: str, uri: str, store: TrackingStore) -> DataFrame:
    """Load the model ``uri`` names and predict a class for every unlabelled specimen.

    Raises on an unknown address or when the specimens lack a required input; specimens with a
    missing measurement are neither scored nor returned.
    """
    models = store.table("models")
    resolved = hist.resolve_model_uris(spark.createDataFrame([(uri,)], "uri string"), models).first()
    if resolved is None or resolved["model_id"] is None:
        raise UnknownModelError(f"no stored model for {uri}")
    samples = read_table(spark, base_dir, "samples")
    check = hist.check_signature(models.filter(F.col("model_id") == resolved["model_id"]), samples.schema, spark).first()
    if check is not None and not check["compatible"]:
        raise IncompatibleInputError(f"scoring table lacks {list(check['missing'])} for {uri}")
    model = rf.load_model(resolved["artifact_location"])
    rows = rf.complete_features(samples.filter(F.col("label").isNull()))
    return rf.predict(model, rows, ["sample_id"]).select("sample_id", "prediction")


def save_models(spark: SparkSession, base_dir: str, store: TrackingStore | None = None) -> DataFrame:
    """Fit the forest, store it under a new run as 'model' and return the stored model rows,
    each checked loadable by reading it back."""
    store = store or TrackingStore(spark, base_dir=base_dir)
    _, model = fitted_forest(spark, base_dir)
    run_id = uuid.uuid4().hex
    saved = save_run_model(spark, store, model, "0", run_id)
    for row in saved.select("artifact_location").collect():
        rf.load_model(row["artifact_location"])
    return store.added("models")


def scoring_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source collection and measurement: how far unlabelled specimens differ from all labelled ones.

    Spellings of a collection that differ in case or outer blanks are one collection.
    """
    s = read_table(spark, base_dir, "samples").withColumn("collection", normal_name("collection", missing=""))
    return feature_drift(s.filter("label is not null"), s.filter("label is null"), "collection", rf.FEATURES)


def tune_classifier(spark: SparkSession, base_dir: str, tree_counts: tuple[int, ...] = TREE_COUNTS, folds: int = FOLDS,
                    store: TrackingStore | None = None, now_ms: int | None = None) -> DataFrame:
    """Cross-validated scores of each forest size; the most accurate (ties: the smaller) is ``selected``.

    Every labelled specimen is predicted once per size, by a forest that has not seen its fold. Each
    size is recorded as a run with its scores; the selected one is refit on all specimens and saved
    under its run as 'model'. At most two forests are held at a time: each is let go once its fold is predicted.
    """
    store = store or TrackingStore(spark, base_dir=base_dir)
    stamp = now_ms if now_ms is not None else int(time.time() * 1000)
    rows = write_snapshot(spark, exact_folds(labelled_samples(spark, base_dir), "sample_id", folds, SEED), "folds")

    def predicted(trees: int, fold: int) -> DataFrame:
        model = rf.fit_forest(rows.filter(F.col("fold") != fold), trees, SEED)
        found = rf.predict(model, rows.filter(F.col("fold") == fold), ["label"]).select(
            F.lit(trees).alias("n_estimators"), F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
        # A lazy result would keep its forest on the driver until all are fit.
        return write_snapshot(spark, found, "fold_predictions")

    with ThreadPool(FITS_AT_ONCE) as pool:
        parts = pool.starmap(predicted, [(trees, fold) for trees in tree_counts for fold in range(folds)])
    cells = cls.confusion_counts(reduce(DataFrame.union, parts), ["n_estimators"])
    scores = cls.weighted_scores(cells, ["n_estimators"]).orderBy(F.desc("accuracy"), "n_estimators").collect()

    runs = {s["n_estimators"]: uuid.uuid4().hex for s in scores}
    ended = int(time.time() * 1000)
    with store.together():
        store.append("runs", spark.createDataFrame(
            [(run, "0", f"{CLASSIFIER_BASE} with {trees} trees", None, "loadlens", 3, 4, "active",
              store.artifact_dir("0", run), stamp, ended) for trees, run in runs.items()], SCHEMAS["runs"]))
        store.append("run_params", spark.createDataFrame(
            [("run", run, "n_estimators", str(trees)) for trees, run in runs.items()], SCHEMAS["run_params"]))
        named = {"accuracy": "accuracy", "precision": "precision", "recall": "recall", "f1_score": "f1"}
        store.append("run_metrics", spark.createDataFrame(
            [("run", runs[s["n_estimators"]], runs[s["n_estimators"]], key, float(s[column]), stamp, 0, None, None)
             for s in scores for key, column in named.items()], SCHEMAS["run_metrics"]))
        if scores:
            best = scores[0]["n_estimators"]
            save_run_model(spark, store, rf.fit_forest(rows, best, SEED), "0", runs[best], MODEL_NAME, stamp)
    return spark.createDataFrame(
        [(s["n_estimators"], s["n"], *[float(s[column]) for column in named.values()], s is scores[0]) for s in scores],
        "n_estimators int, n bigint, accuracy double, precision double, recall double, f1_score double, selected boolean")
