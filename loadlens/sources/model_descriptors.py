"""Loader for the descriptor that a tracking store keeps beside every model.

A descriptor is nested text: blocks are indented, lists have a dash before every item, and long texts go
on over deeper lines. One small function per file lists the values with their place in the nesting; what
the values mean is left to the column expressions that read all other descriptors.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.session import ship_package
from loadlens.sinks.catalogue import TableCatalogue
from loadlens.sources.file_trees import list_files, read_contents
from loadlens.sources.store_files import BREAK, FOLD, parse_value
from loadlens.sources.tables import SCHEMAS, read_table

FILE_NAME = "MLmodel"
#: Where each column stands in a descriptor, and its type.
FIELDS = {
    "model_id": ("model_id", T.StringType()), "run_id": ("run_id", T.StringType()), "artifact_path": ("artifact_path", T.StringType()),
    "size_bytes": ("model_size_bytes", T.LongType()), "created_at": ("utc_time_created", T.StringType()),
    "loader": ("flavors.python_function.loader_module", T.StringType()),
    "inputs": ("signature.inputs", T.StringType()), "outputs": ("signature.outputs", T.StringType()),
}
_FIELD = re.compile(r"([^\s'\"#:-][^:]*):(?: +(.*))?$")


def nested_values(text: str) -> list[tuple[str, str]]:
    """(place, raw value) of every value, in order; places are the names of all blocks around it and its own,
    joined by dots, and items of lists are numbered from 0.

    In a value that goes on over several lines, marks stand for the breaks between them.
    """
    found: list[list[str]] = []
    around: list[tuple[float, str]] = []  # indentation and place of the open blocks
    items: dict[str, int] = {}
    value_at, empty = -1.0, 0  # indentation of the last line that holds a value, and empty lines since
    for line in text.split("\n"):
        rest = line.lstrip(" ")
        depth: float = len(line) - len(rest)
        if not rest:
            empty += 1
            continue
        if found and 0 <= value_at < depth:
            found[-1][1] += (BREAK * empty or FOLD) + rest
            empty = 0
            continue
        empty, value_at = 0, -1.0
        while rest == "-" or rest.startswith("- "):
            # An item may stand as deep as the name of its list, so it counts as slightly deeper.
            around = [block for block in around if block[0] < depth + 0.5]
            parent = around[-1][1] + "." if around else ""
            items[parent] = items.get(parent, -1) + 1
            around.append((depth + 0.5, f"{parent}{items[parent]}"))
            rest, depth = rest[2:].lstrip(" "), depth + len(rest) - len(rest[2:].lstrip(" "))
        field = _FIELD.match(rest)
        if field:
            around = [block for block in around if block[0] < depth]
            around.append((depth, (around[-1][1] + "." if around else "") + field[1]))
            rest = field[2] or ""
        if rest and around:
            found.append([around[-1][1], rest])
            value_at = around[-1][0]
    return [(place, raw) for place, raw in found]


def read_model_descriptors(spark: SparkSession, root: str) -> DataFrame:
    """One row per model descriptor anywhere under ``root``; fields that it lacks are NULL.

    ``created_at`` is in epoch milliseconds; ``inputs`` and ``outputs`` are the signature's JSON texts.
    """
    ship_package(spark)

    @F.pandas_udf("array<struct<place: string, raw: string>>")
    def values(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"place": place, "raw": raw} for place, raw in nested_values(text)])

    files = list_files(spark, root).filter(F.element_at(F.split("name", "/"), -1) == FILE_NAME)
    read = read_contents(files, root).select("name", values(F.decode("content", "UTF-8")).alias("values"))
    entries = F.map_from_entries(F.filter("values", lambda value: value["place"].isin([place for place, _ in FIELDS.values()])))
    fields = read.select(entries.alias("fields")).select(*[
        parse_value(F.coalesce(F.col("fields")[place], F.lit("")), kind).alias(name)
        for name, (place, kind) in FIELDS.items()])
    created = F.unix_millis(F.concat("created_at", F.lit("Z")).try_cast("timestamp"))
    return fields.withColumn("created_at", created)


def ingest_model_descriptors(spark: SparkSession, root: str, base_dir: str, catalogue: TableCatalogue | None = None) -> DataFrame:
    """Load all model descriptors under ``root`` and bring size and signature of the models table up to date.

    Models that the table lacks are added, with what their descriptor says. Returns the descriptors' rows.
    """
    catalogue = catalogue or TableCatalogue(spark, base_dir)
    found = catalogue.append("model_descriptors", read_model_descriptors(spark, root))
    signature = F.when(F.coalesce("inputs", "outputs").isNotNull(), F.to_json(F.struct("inputs", "outputs")))
    latest = found.filter("model_id is not null").withColumn("signature", signature).groupBy("model_id").agg(
        F.max_by(F.struct("run_id", "artifact_path", "size_bytes", "created_at", "signature"), "created_at").alias("new"))
    own = {"source_run_id": "run_id", "artifact_location": "artifact_path", "creation_timestamp": "created_at",
           "last_updated_timestamp": "created_at"}

    def updated(kept: DataFrame | None) -> DataFrame:
        models = read_table(spark, base_dir, "models") if kept is None else kept
        both = models.join(latest, "model_id", "full")
        columns = {name: F.coalesce(name, F.col(f"new.{source}")) for name, source in own.items()}
        columns |= {name: F.coalesce(F.col(f"new.{name}"), name) for name in ("size_bytes", "signature")}
        return both.select(*[columns.get(name, F.col(name)).alias(name) for name in SCHEMAS["models"].fieldNames()])

    catalogue.update("models", updated)
    return found
