"""Numbers that tell the rows of a table apart and keep the order of their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loadlens.sinks.store import write_snapshot


def ids_are_keys(docs: DataFrame, doc_id: str = "doc_id") -> bool:
    """Whether the ids are whole numbers, none of which is null or repeated."""
    if not isinstance(docs.schema[doc_id].dataType, IntegralType):
        return False
    counts = docs.groupBy(doc_id).agg(F.count("*").alias("n"))
    return counts.filter(F.col(doc_id).isNull() | (F.col("n") > 1)).isEmpty()


def with_row_key(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add a BIGINT ``key``, different in every row and rising with the id.

    Ids that are keys serve as they are; otherwise the rows are numbered.
    """
    if ids_are_keys(docs, doc_id):
        return docs.withColumn(key, F.col(doc_id).cast("long"))
    return number_rows(docs, key, doc_id, text)


def number_rows(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Sort the rows by id, then by a hash of the text, rows without an id last, and number them as ``key``.

    The result is written, so that a row keeps its number.
    """
    order = [F.col(doc_id).isNull(), F.col(doc_id), F.xxhash64(text)]
    numbered = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return write_snapshot(docs.sparkSession, numbered.withColumn(key, F.monotonically_increasing_id()), "numbered")


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores behind it as long as the table has such a column."""
    while name in docs.columns:
        name += "_"
    return name
