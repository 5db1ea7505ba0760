"""Declared schemas for the input tables and a reader that applies them.

Reading with a declared schema (never an inferred one) keeps types stable across files and lets
the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MEASURES = ["active_power", "reactive_power", "voltage", "global_intensity",
            "sub_meter_1", "sub_meter_2", "sub_meter_3"]

READINGS = _schema(("meter_id", S), ("dt", T.TimestampNTZType()), ("received_at", T.TimestampType()),
                   *[(m, D) for m in MEASURES])

SAMPLES = _schema(("sample_id", L), ("collection", S), ("blade_length_cm", D), ("blade_width_cm", D),
                  ("stalk_length_cm", D), ("stalk_width_cm", D), ("label", I),
                  ("recorded_at", T.TimestampType()))

CLASS_PREDICTIONS = _schema(("run_id", S), ("sample_id", L), ("predicted", I),
                            ("probabilities", T.ArrayType(D)), ("scored_at", T.TimestampType()))

EXPERIMENTS = _schema(("experiment_id", S), ("name", S), ("artifact_location", S), ("lifecycle_stage", S),
                      ("creation_time", L), ("last_update_time", L))

RUNS = _schema(("run_id", S), ("experiment_id", S), ("run_name", S), ("parent_run_id", S), ("user_id", S),
               ("status", I), ("source_type", I), ("lifecycle_stage", S), ("artifact_uri", S),
               ("start_time", L), ("end_time", L))

RUN_METRICS = _schema(("owner_type", S), ("owner_id", S), ("run_id", S), ("key", S), ("value", D),
                      ("timestamp", L), ("step", L), ("dataset_name", S), ("dataset_digest", S))

RUN_PARAMS = _schema(("owner_type", S), ("owner_id", S), ("key", S), ("value", S))
RUN_TAGS = RUN_PARAMS

DATASET_COLUMN = T.StructType([T.StructField("name", S), T.StructField("type", S),
                               T.StructField("required", B)])

RUN_DATASETS = _schema(("dataset_id", S), ("name", S), ("digest", S), ("num_rows", L), ("num_elements", L),
                       ("columns", T.ArrayType(DATASET_COLUMN)), ("source", S), ("source_type", S))

RUN_INPUTS = _schema(("run_id", S), ("dataset_id", S), ("context", S))

RUN_OUTPUTS = _schema(("run_id", S), ("model_id", S), ("step", L))

MODELS = _schema(("model_id", S), ("experiment_id", S), ("source_run_id", S), ("name", S), ("status", I),
                 ("artifact_location", S), ("size_bytes", L), ("signature", S), ("creation_timestamp", L),
                 ("last_updated_timestamp", L))

MODEL_VERSIONS = _schema(("name", S), ("version", L), ("model_id", S), ("run_id", S), ("current_stage", S),
                         ("status", S), ("source", S), ("storage_location", S), ("creation_timestamp", L),
                         ("last_updated_timestamp", L))

REGISTERED_MODELS = _schema(("name", S), ("description", S), ("creation_timestamp", L), ("last_updated_timestamp", L))

VERSION_SNAPSHOTS = _schema(("name", S), ("version", L), ("snapshot_at", L), ("current_stage", S))

METERS = _schema(("meter_id", S), ("site", S), ("tariff", S), ("timezone", S))

SCHEMAS = {
    "readings": READINGS,
    "samples": SAMPLES,
    "class_predictions": CLASS_PREDICTIONS,
    "experiments": EXPERIMENTS,
    "runs": RUNS,
    "run_metrics": RUN_METRICS,
    "run_params": RUN_PARAMS,
    "run_tags": RUN_TAGS,
    "run_datasets": RUN_DATASETS,
    "run_inputs": RUN_INPUTS,
    "run_outputs": RUN_OUTPUTS,
    "models": MODELS,
    "registered_models": REGISTERED_MODELS,
    "model_versions": MODEL_VERSIONS,
    "version_snapshots": VERSION_SNAPSHOTS,
    "meters": METERS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str, partition_column: str | None = None,
                    lower_bound=None, upper_bound=None, num_partitions: int | None = None,
                    properties: dict | None = None) -> DataFrame:
    """Read a database table in parallel and give it the declared schema of table ``name``.

    With ``partition_column`` and bounds, Spark issues ``num_partitions`` range queries in
    parallel; column pruning and simple filters of the job are pushed into those queries. The
    columns are cast to the declared types and taken in declared order.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partition column needs a lower and an upper bound")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions or 1)))
    df = reader.load()
    schema = SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields if f.name in df.columns])

