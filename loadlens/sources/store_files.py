"""Bulk loaders for a file-based tracking store: metric logs, one-value files and descriptors.

A store keeps one small file per logged item under ``<experiment>/<run>/...`` or
``<experiment>/models/<model>/...``. Tasks list and read the files; the owner and key come from each
file's path below the store's root, the values from its content, by column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.session import qualified_path
from loadlens.sinks.store import write_snapshot
from loadlens.sources.file_trees import list_files, read_contents, read_lines
from loadlens.sources.tables import SCHEMAS

METRIC_PATH = r"^[^/]+/(models/)?([^/]+)/metrics/(.+)$"
ONE_VALUE_PATH = r"^[^/]+/(models/)?([^/]+)/(params|tags)/(.+)$"


def _owner_type(pattern: str) -> Column:
    return F.when(F.regexp_extract("name", pattern, 1) == "", F.lit("run")).otherwise(F.lit("model"))


def list_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (all levels) with its path, size in bytes and modification time.

    Empty files and names that start with ``_`` or ``.`` are listed like any other; no file is read.
    """
    path = F.concat(F.lit(qualified_path(spark, root) + "/"), "name")
    return list_files(spark, root).select(path.alias("path"), "size_bytes", "modified")


def ingest_metric_logs(spark: SparkSession, root: str) -> DataFrame:
    """One row per metric line of every ``.../metrics/<key>`` file of the store at ``root``.

    A line is 'timestamp value step', then the run's id if it is not the owner's, then a dataset's
    name and digest if the value was measured on one: three to six fields.
    """
    files = list_files(spark, root).filter(F.col("name").rlike(METRIC_PATH))
    lines = read_lines(files, root).filter("line != ''")
    owner = F.regexp_extract("name", METRIC_PATH, 2)
    parts = F.split(F.col("line"), " ")
    count = F.size(parts)
    names_run = count.isin(4, 6)
    field = (lambda i: F.get(parts, F.lit(i)))
    return lines.select(
        _owner_type(METRIC_PATH).alias("owner_type"), owner.alias("owner_id"),
        F.when(names_run, field(3)).otherwise(owner).alias("run_id"),
        F.regexp_extract("name", METRIC_PATH, 3).alias("key"),
        field(1).try_cast("double").alias("value"),
        field(0).try_cast("long").alias("timestamp"),
        field(2).try_cast("long").alias("step"),
        F.when(count >= 5, F.get(parts, count - 2)).alias("dataset_name"),
        F.when(count >= 5, F.get(parts, count - 1)).alias("dataset_digest"))


def ingest_params_tags(spark: SparkSession, root: str) -> DataFrame:
    """One row per file ``.../(params|tags)/<key>`` of a run or model in the store at ``root``.

    Values are the files' bytes decoded as UTF-8, unchanged (blanks and line breaks kept, an empty
    file is an empty value).
    """
    files = list_files(spark, root).filter(F.col("name").rlike(ONE_VALUE_PATH))
    kind = F.regexp_extract("name", ONE_VALUE_PATH, 3)
    return read_contents(files, root).select(
        F.when(kind == "params", F.lit("param")).otherwise(F.lit("tag")).alias("kind"),
        _owner_type(ONE_VALUE_PATH).alias("owner_type"), F.regexp_extract("name", ONE_VALUE_PATH, 2).alias("owner_id"),
        F.regexp_extract("name", ONE_VALUE_PATH, 4).alias("key"), F.decode(F.col("content"), "UTF-8").alias("value"))


# Where each kind of descriptor lives, relative to the store root.
DESCRIPTOR_PATHS = {
    "experiments": r"^[^/]+/meta\.yaml$",
    "runs": r"^(?!models/)[^/]+/[^/]+/meta\.yaml$",
    "models": r"^[^/]+/models/[^/]+/meta\.yaml$",
    "run_datasets": r"^[^/]+/datasets/[^/]+/meta\.yaml$",
    "run_inputs": r"^[^/]+/[^/]+/inputs/[^/]+/meta\.yaml$",
    "run_outputs": r"^[^/]+/[^/]+/outputs/[^/]+/meta\.yaml$",
    "registered_models": r"^models/[^/]+/meta\.yaml$",
    "model_versions": r"^models/[^/]+/version-[0-9]+/meta\.yaml$",
}

# Fields that hold values of columns for which a descriptor has no field of the same name.
OTHER_FIELDS = {"run_datasets": ["profile", "schema"], "run_inputs": ["source_id", "tags"],
                "run_outputs": ["destination_id"]}

FIELD_LINE = r"(?s)^([A-Za-z_][A-Za-z0-9_]*):[ ]?(.*)$"
# Marks in a raw value: a line break that counts, and one between the lines of a folded or nested value.
BREAK, FOLD = "\x01", "\x02"
# Escapes that double-quoted text may hold and JSON does not know.
ESCAPES = {"x([0-9A-Fa-f]{2})": "u00$2", "0": "u0000", "a": "u0007", "v": "u000b", "e": "u001b", "N": "u0085",
           "_": "u00a0", "L": "u2028", "P": "u2029"}


def _quoted(raw: Column) -> Column:
    """The content of a double-quoted text."""
    text = F.regexp_replace(raw, rf"\\{FOLD}(\\(?= ))?", "")
    for escape, code in ESCAPES.items():
        text = F.regexp_replace(text, rf"(?<!\\)((?:\\\\)*)\\{escape}", rf"$1\\{code}")
    return F.from_json(F.concat(F.lit("["), F.translate(text, FOLD, " "), F.lit("]")), "array<string>")[0]


def parse_value(raw: Column, dtype: T.DataType) -> Column:
    """A descriptor value: empty, ``null`` and ``~`` are NULL, a double-quoted text may hold escapes,
    in single-quoted text a doubled quote is one quote, complex types are JSON, anything else is cast
    from its text."""
    plain = F.translate(raw, BREAK + FOLD, "\n ")
    single = F.replace(F.substr(plain, F.lit(2), F.length(plain) - 2), F.lit("''"), F.lit("'"))
    text = F.when(raw.startswith('"'), _quoted(raw)).when(raw.rlike("(?s)^'.*'$"), single).otherwise(plain)
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        parsed = F.from_json(text, dtype)
    elif isinstance(dtype, T.StringType):
        parsed = text
    else:
        parsed = text.try_cast(dtype)
    return F.when(raw.isin("", "null", "~"), F.lit(None).cast(dtype)).otherwise(parsed)


def descriptor_fields(spark: SparkSession, root: str) -> DataFrame:
    """(path below ``root``, field, raw value) for every top-level field of every meta.yaml there.

    A long text may go on over indented lines, where an empty line is a line break; nested fields
    stay in the raw value of the field that holds them.
    """
    files = list_files(spark, root).filter(F.col("name").endswith("/meta.yaml"))
    text = F.regexp_replace(F.decode("content", "UTF-8"), r"\n *(?=\n)", BREAK)
    text = F.regexp_replace(F.regexp_replace(text, rf"{BREAK}\n +(?=\S)", BREAK), r"\n +(?=\S)", FOLD)
    lines = read_contents(files, root).select(F.col("name").alias("path"), F.explode(F.split(text, "\n")).alias("line"))
    lines = lines.filter(F.col("line").rlike(FIELD_LINE))
    return lines.select("path", F.regexp_extract("line", FIELD_LINE, 1).alias("field"),
                        F.regexp_extract("line", FIELD_LINE, 2).alias("raw"))


def _other_values(table: str) -> dict[str, Column]:
    """Columns that come from a descriptor's path or from one of its ``OTHER_FIELDS``."""
    folder = F.split("path", "/")
    own = F.element_at(folder, -2)

    def text(field: str) -> Column:
        return parse_value(F.col(field), T.StringType())

    if table == "run_datasets":
        columns = F.regexp_extract(text("schema"), r"(?s)\[.*\]", 0)
        return {"dataset_id": own, "columns": F.from_json(columns, SCHEMAS[table]["columns"].dataType),
                "num_rows": F.get_json_object(text("profile"), "$.num_rows").try_cast("long"),
                "num_elements": F.get_json_object(text("profile"), "$.num_elements").try_cast("long")}
    if table == "run_inputs":
        context = F.nullif(F.regexp_extract("tags", rf"\.context: ([^{FOLD}]+)", 1), F.lit(""))
        return {"run_id": folder[1], "dataset_id": text("source_id"), "context": parse_value(context, T.StringType())}
    if table == "run_outputs":
        return {"run_id": folder[1], "model_id": F.coalesce(text("destination_id"), own)}
    return {}


def load_descriptors(fields: DataFrame, table: str) -> DataFrame:
    """One row per descriptor of kind ``table``, with that table's declared columns and types.

    The run of an input or output is the one in whose folder the descriptor lies.
    """
    schema = SCHEMAS[table]
    mine = fields.filter(F.col("path").rlike(DESCRIPTOR_PATHS[table]))
    wide = mine.groupBy("path").agg(*[F.max(F.when(F.col("field") == name, F.col("raw"))).alias(name)
                                      for name in [*schema.fieldNames(), *OTHER_FIELDS.get(table, [])]])
    other = _other_values(table)
    return wide.select(*[F.coalesce(other.get(f.name, F.lit(None)), parse_value(F.col(f.name), f.dataType)).alias(f.name)
                         for f in schema.fields])


def ingest_run_metadata(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every descriptor kind under ``root``, written as its own table; the tree is read once."""
    fields = write_snapshot(spark, descriptor_fields(spark, root), "descriptor_fields")
    return {table: write_snapshot(spark, load_descriptors(fields, table), table) for table in DESCRIPTOR_PATHS}


# Per kind of record: its table and the columns that hold its id, what it belongs to, its label and its time.
CATALOGUE = {
    "experiment": ("experiments", "experiment_id", None, "name", "creation_time"),
    "run": ("runs", "run_id", "experiment_id", "run_name", "start_time"),
    "model": ("models", "model_id", "source_run_id", "name", "creation_timestamp"),
    "dataset": ("run_datasets", "dataset_id", None, "name", None),
    "input": ("run_inputs", "dataset_id", "run_id", "context", None),
    "output": ("run_outputs", "model_id", "run_id", None, None),
    "registered_model": ("registered_models", "name", None, "name", "creation_timestamp"),
    "version": ("model_versions", "version", "name", "current_stage", "creation_timestamp"),
}


def import_store(spark: SparkSession, root: str) -> DataFrame:
    """Load every descriptor of the store at ``root`` into tables and list the records found.

    Returns kind, id, parent_id, label and created_at (epoch milliseconds), one row per descriptor.
    """
    tables = ingest_run_metadata(spark, root)

    def records(kind: str, table: str, *columns: str | None) -> DataFrame:
        values = [F.lit(None) if name is None else F.col(name) for name in columns]
        return tables[table].select(F.lit(kind).alias("kind"), *[
            value.cast(dtype).alias(name) for value, (name, dtype) in zip(values, [
                ("id", "string"), ("parent_id", "string"), ("label", "string"), ("created_at", "long")])])

    return reduce(DataFrame.union, [records(kind, *entry) for kind, entry in CATALOGUE.items()])
