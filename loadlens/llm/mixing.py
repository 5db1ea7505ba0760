"""Mixing sources to target weights along a curriculum that changes over the training run.

Each source has a weight that moves linearly from the start of training to its end. The integral of
that schedule is the source's share of all words; no source supplies more than ``MAX_REPEATS`` times
its own words, and what is over goes to the others by weight. The words of a source are laid end to
end in a seeded order, repeats after the first pass. The word at which a document starts is then
looked up in the source's cumulative demand, which gives its position in training (0 to 1).

All work is done by DataFrame operations. Running word counts are summed per hash range first, so a
source that holds most of the corpus is never ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loadlens.llm.row_keys import unused_name
from loadlens.sinks.store import write_snapshot

#: Weight at the start and at the end of training; sources take them in turn. The means are 1, 2, 3.
SCHEDULES = ((1.25, 0.75), (2.0, 2.0), (2.5, 3.5))
MAX_REPEATS = 3
#: A document up to this share of its source's target is taken whole or not at all.
WHOLE_SHARE = 0.02
_RANGE_BITS = 12
_WORDS = "[^\\x20\\x09-\\x0D]+"


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(_WORDS)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, schedules: tuple = SCHEDULES, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add the schedule and ``target`` (words to take) to a table of one row per source.

    ``sources`` has ``source`` and ``source_size``; null comes last in the order by code point.
    Targets are ``least(max_repeats * source_size, level * weight)`` with the one level at which
    they add up to all words. The level is found by passing through the sources in the order in
    which they reach their limit; the table has one row per source, so one task suffices.
    """
    def ramp(side: int) -> Column:
        return F.element_at(F.array(*[F.lit(float(s[side])) for s in schedules]), F.col("turn"))

    order = W.orderBy(F.col("source").asc_nulls_last())
    ranked = (sources.withColumn("turn", (F.row_number().over(order) - 1) % len(schedules) + 1)
              .select("source", "source_size", ramp(0).alias("starts_at"), ramp(1).alias("ends_at"))
              .withColumn("weight", (F.col("starts_at") + F.col("ends_at")) / 2)
              .withColumn("limit", (F.col("source_size") * max_repeats).cast("double"))
              .withColumn("reach", F.col("limit") / F.col("weight")))
    by_reach = W.orderBy("reach", F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    before = F.coalesce(F.sum("limit").over(by_reach.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_reach.rowsBetween(0, W.unboundedFollowing))
    leveled = ranked.withColumn("level", (F.sum("source_size").over(everything) - before) / left)
    level = F.max(F.when(F.col("reach") >= F.col("level"), F.col("level"))).over(everything)
    return leveled.withColumn("target", F.least("limit", level * F.col("weight"))).select(
        "source", "source_size", "starts_at", "ends_at", "target")


def _position(demanded: Column) -> Column:
    """When a source's cumulative demand reaches this share of its target: the inverse of its integral."""
    start, end = F.col("starts_at"), F.col("ends_at")
    total = (start + end) * demanded
    return F.coalesce(F.try_divide(total, start + F.sqrt(start * start + (end - start) * total)), F.lit(0.0))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
                schedules: tuple = SCHEDULES, max_repeats: int = MAX_REPEATS, row_key: str | None = None) -> DataFrame:
    """Plan the mix: one row per document, sorted by the position at which training first meets it.

    Returns doc_id, size (words), source_size, target (of its source), taken (words the mix takes,
    repeats counted) and copies, an array of (position, words), empty if the document is not used.
    The document at which a source reaches its target is taken whole or left out, whichever comes nearer;
    only one that makes up more than WHOLE_SHARE of the target is cut there. Null and empty texts have
    size 0 and are not taken. Equal rows are separate documents; a column that tells them apart can be
    passed on as ``row_key``. The same input gives the same plan.
    """
    passed = [] if row_key is None else [F.col(row_key).alias("row_key")]
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                        word_count(text).alias("size"), *passed)
    sized = write_snapshot(docs.sparkSession, sized, "word_counts")
    keyed = (sized.withColumn("place", F.xxhash64("doc_id"))
             .withColumn("range", F.shiftrightunsigned("place", 64 - _RANGE_BITS))
             .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), schedules, max_repeats)
    targets = targets.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    ranges = keyed.groupBy("key", "range").agg(F.sum("size").alias("words"))
    earlier = W.partitionBy("key").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    ranges = (ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
              .join(targets, "key"))
    within = W.partitionBy("key", "range").orderBy("place", "doc_id", "size", *["row_key"] * len(passed)).rowsBetween(
        W.unboundedPreceding, 0)
    placed = (keyed.join(ranges, ["key", "range"])
              .withColumn("start", F.col("before") + F.sum("size").over(within) - F.col("size"))
              .withColumn("wanted", F.round("target").cast("long")))

    def copy(turn: Column) -> Column:
        start = F.col("start") + turn * F.col("source_size")
        left = F.col("wanted") - start
        nearest = F.when(2 * left >= F.col("size"), F.col("size")).otherwise(0)
        words = F.when(F.col("size") <= WHOLE_SHARE * F.col("target"), nearest).otherwise(F.least("size", left))
        return F.struct(_position(start / F.greatest("target", F.lit(1.0))).alias("position"),
                        words.alias("words"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), copy), lambda c: c["words"] > 0)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return (placed.withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", taken.alias("taken"), "copies",
                    *["row_key"] * len(passed))
            .orderBy(F.get("copies", F.lit(0))["position"].asc_nulls_last(), "doc_id"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(docs).drop("copies")


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in training order, each as often as the mix takes it; all columns stay.

    A document that the target cuts short keeps its first words. Repeated rows and rows without an id are
    documents like any other: rows are numbered once, in a written table, for the join.
    """
    number = unused_name(docs, "row_number")
    numbered = write_snapshot(spark, docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    plan = (mix_sources(numbered, row_key=number)
            .select(F.col("row_key").alias(number), F.col("size").alias("_size"), F.explode("copies").alias("_copy")))
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"{_WORDS}[\\x20\\x09-\\x0D]*"), F.lit(0)),
                                 F.lit(1), F.col("_copy.words").cast("int")), "")
    text = F.when(F.col("_copy.words") < F.col("_size"), F.rtrim(start)).otherwise(F.col("text"))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return (numbered.join(plan, number).withColumn("text", text).withColumn("n_chars", length)
            .orderBy("_copy.position", "doc_id").select(*docs.columns))
