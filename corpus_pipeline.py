"""Turns raw documents into packed training sequences, one written table per stage.

Low-quality texts go first, then near duplicates and repeated passages; what remains is mixed to the
sources' target weights and packed into sequences. Each stage reads what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.llm.mixing import mixed_documents
from loadlens.llm.packing import pack_corpus
from loadlens.llm.quality import keep_good_documents
from loadlens.llm.repeats import cut_repeats
from loadlens.llm.simhash import keep_one_of_each_group
from loadlens.sinks.store import write_snapshot

STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeats),
    ("source_mix", mixed_documents),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_snapshot(spark, stage(spark, docs, tables_dir), name)
    return docs
