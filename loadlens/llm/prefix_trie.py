"""Trie of the prefixes that conversations share, after each was rebuilt on the head of a base conversation.

A rebuilt conversation opens with the first turns of its base and goes on with its own later turns. No text
is copied for that. A run of turns has a product (number of turns, polynomial hash), and products compose:
the hash of two runs is the first one's plus the second one's, shifted by the first one's length. So the hash
of every rebuilt prefix follows from two stored products, its base's head and its own turns after the head.
The same rule joins the stretches into which long conversations are cut.

Prefixes with equal hashes form a node. Each row keeps a reference to its last turn, a digest of role and text.
If the members of every node agree on it, they agree on all turns before it as well, since each turn less
leaves equal hashes again. Where a node's members disagree, everything is hashed anew at other points.

Sums over subtrees need no walk through the trie. A conversation shares its first turns with smaller ones up
to some depth and is the first to reach every node below; so what it adds to a node above follows from that
depth alone.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.llm.mixing import word_count
from loadlens.sinks.store import write_snapshot

HEAD_TURNS = 4
FAMILY = 20
#: Turn numbers whose turns are ordered together.
STRETCH = 4096
_PRIME = 2**31 - 1
_HASHES = ["hash_0", "hash_1", "hash_2"]
_NODE = ["depth", *_HASHES]
_DIGIT_BITS = 8


def hash_points(attempt: int) -> list[int]:
    """The points at which the hash polynomials are evaluated; each attempt has its own."""
    return [random.Random(f"{attempt}-{name}").randrange(2, _PRIME - 1) for name in _HASHES]


def _power(point: int, exponent: Column) -> Column:
    """``point ** exponent`` modulo the prime, for exponents below 2**32, one table per digit."""
    result = F.lit(1).cast("long")
    for digit in range(4):
        step = pow(point, 1 << (_DIGIT_BITS * digit), _PRIME)
        table = F.expr(f"array({', '.join(f'{pow(step, k, _PRIME)}L' for k in range(1 << _DIGIT_BITS))})")
        low = F.shiftright(exponent.cast("long"), _DIGIT_BITS * digit).bitwiseAND((1 << _DIGIT_BITS) - 1)
        result = result * F.get(table, low.cast("int")) % _PRIME
    return result


def turn_products(turns: DataFrame, points: list[int]) -> DataFrame:
    """Per turn: its place (from 1), words and digest, and words and hashes of the conversation up to it.

    Turns are ordered by turn number, null first, then by digest. Stretches of turn numbers are ordered
    on their own and joined by composing their products, so no task orders a whole long conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-1 << 62)).alias("stretch"),
        word_count("text").alias("turn_words"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"))
    ordered = Window.partitionBy("conv_id", "stretch").orderBy("turn", "digest")
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    local = said.withColumn("place", F.row_number().over(ordered)).withColumn("words", F.sum("turn_words").over(upto))
    for number, (name, point) in enumerate(zip(_HASHES, points)):
        value = F.pmod(F.xxhash64("digest", F.lit(number)), F.lit(_PRIME))
        local = local.withColumn(name, F.sum(value * _power(point, F.col("place")) % _PRIME).over(upto) % _PRIME)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)

    def before(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(earlier), F.lit(0))

    stretches = (local.groupBy("conv_id", "stretch")
                 .agg(F.max("place").alias("place"), F.max("words").alias("words"),
                      *[F.max_by(name, "place").alias(name) for name in _HASHES])
                 .withColumn("turns_before", before(F.col("place"))))
    shifted = {name: F.col(name) * _power(point, F.col("turns_before")) % _PRIME for name, point in zip(_HASHES, points)}
    stretches = stretches.select("conv_id", "stretch", "turns_before", before(F.col("words")).alias("words_before"),
                                 *[(before(value) % _PRIME).alias(f"{name}_before") for name, value in shifted.items()])
    return local.join(stretches, ["conv_id", "stretch"]).select(
        "conv_id", (F.col("turns_before") + F.col("place")).alias("place"), "turn_words", "digest",
        (F.col("words_before") + F.col("words")).alias("words"),
        *[((F.col(f"{name}_before") + shifted[name]) % _PRIME).alias(name) for name in _HASHES])


def rebuilt_prefixes(products: DataFrame, points: list[int], base: Column, head: Column) -> DataFrame:
    """One row per conversation and depth, from 0: the hashes, words and last turn of the rebuilt prefix.

    ``base`` and ``head`` are expressions on conv_id: whose first turns are taken, and how many (below
    HEAD_TURNS). All are taken if the base has fewer, none if there is no such conversation.
    """
    kept = ["words", "turn_words", "digest", *_HASHES]
    opening = F.array_sort(F.collect_list(F.when(F.col("place") < HEAD_TURNS, F.struct("place", *kept))))
    convs = products.groupBy("conv_id").agg(F.max("place").alias("own_turns"), opening.alias("opening"))
    bases = convs.select(F.col("conv_id").alias("base"), F.col("opening").alias("base_opening"))
    convs = (convs.withColumn("base", base).withColumn("head", head.cast("int")).join(bases, "base", "left")
             .withColumn("taken", F.slice(F.coalesce("base_opening", F.slice("opening", 1, 0)), F.lit(1), F.col("head")))
             .select("conv_id", "head", "taken", F.size("taken").alias("n_taken"),
                     F.get("taken", F.size("taken") - 1).alias("left_out_of"), F.get("opening", F.col("head") - 1).alias("cut"),
                     (F.size("taken") + F.greatest(F.lit(0), F.col("own_turns") - F.col("head"))).alias("length")))
    none = [F.lit(0).cast("long").alias(name) if name != "digest" else F.lit(None).cast("binary").alias(name) for name in kept]
    roots = convs.select("conv_id", "length", F.lit(0).cast("long").alias("depth"), *none)
    heads = (convs.select("conv_id", "length", F.explode("taken").alias("turn"))
             .select("conv_id", "length", F.col("turn.place").alias("depth"), *[f"turn.{name}" for name in kept]))

    def part(of: str, name: str) -> Column:
        return F.coalesce(F.col(f"{of}.{name}"), F.lit(0))

    own = products.join(convs.drop("taken"), "conv_id").filter("place > head")
    composed = [((part("left_out_of", name) + F.pmod(F.col(name) - part("cut", name), F.lit(_PRIME))
                  * _power(pow(point, -1, _PRIME), F.col("head") - F.col("n_taken"))) % _PRIME).alias(name)
                for name, point in zip(_HASHES, points)]
    tails = own.select("conv_id", "length", (F.col("place") - F.col("head") + F.col("n_taken")).alias("depth"),
                       (part("left_out_of", "words") + F.col("words") - part("cut", "words")).alias("words"),
                       "turn_words", "digest", *composed)
    return roots.union(heads).union(tails)


def _member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conv_ids per node, in order; ids stream through, however many a node has."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            keys = batch[_NODE].to_numpy()
            begin = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else []
            done = []
            for start, ids in zip(begin, np.split(batch["conv_id"].to_numpy(), begin[1:])):
                joined = ",".join(map(str, ids.tolist())).encode()
                if node == tuple(keys[start]):
                    state.update(b"," + joined)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = tuple(keys[start]), sha256(joined)
            yield pd.DataFrame(done, columns=[*_NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*_NODE, "ends_sha256"])

    schema = ", ".join(f"{name} long" for name in _NODE) + ", ends_sha256 string"
    return (ends.select(*_NODE, "conv_id").repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id")
            .mapInPandas(digest, schema))


def prefix_trie(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """The nodes of the trie over all rebuilt conversations; ``turns`` has conv_id, turn, role and text.

    Per node: conv_id (its smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens (words that storing shared prefixes once saves in its subtree) and ends_sha256 (digest of the
    members that end there). Null roles and texts count as empty, a repeated row is a turn of its own, and rows
    without conv_id are left out. Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    for attempt in count():
        points = hash_points(attempt)
        products = write_snapshot(spark, turn_products(turns, points), "turn-products")
        prefixes = write_snapshot(spark, rebuilt_prefixes(products, points, base, head), "prefixes")
        nodes = write_snapshot(spark, prefixes.filter("depth > 0").groupBy(*_NODE).agg(
            F.min("conv_id").alias("first"), F.count("*").alias("n"), F.max("length").alias("longest"),
            (F.min("digest") != F.max("digest")).alias("differs")).filter("n > 1"), "shared-prefixes")
        if nodes.filter("differs").isEmpty():
            break
    root = prefixes.agg(F.min("conv_id")).first()[0]
    known = F.col("first") < F.col("conv_id")  # a smaller conversation has this prefix as well
    shared = (prefixes.join(nodes, _NODE).groupBy("conv_id")
              .agg(F.max(F.when(known, F.col("depth"))).alias("shared_depth"), F.max(F.when(known, F.col("words"))).alias("shared_words"),
                   F.max_by("first", F.when(known, F.col("depth"))).alias("left"),
                   F.bool_or((F.col("depth") == F.col("length")) & (known | (F.col("longest") > F.col("length")))).alias("goes_on")))
    rows = (prefixes.join(shared, "conv_id", "left").fillna({"shared_depth": 0, "shared_words": 0, "goes_on": False})
            .withColumn("left", F.coalesce("left", F.lit(root))))
    parent = F.when(F.col("depth") > F.col("shared_depth") + 1, F.col("conv_id")).when(F.col("depth") > 0, F.col("left"))
    new_below = (F.col("shared_depth") <= F.col("depth")) & (F.col("depth") < F.col("length"))
    saved = F.greatest(F.lit(0), F.col("shared_words") - F.col("words") + F.col("turn_words"))
    trie = rows.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min_by(parent, "conv_id").alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.count_if(new_below).alias("n_children"),
        F.greatest(F.lit(1), F.count_if((F.col("length") > 0) & ~F.col("goes_on"))).cast("long").alias("n_leaves"),
        F.sum(saved).alias("saved_tokens"))
    ends = _member_digests(prefixes.filter("depth = length"))
    return trie.join(ends, _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trie of all conversations, each rebuilt on up to three turns of the first one of its family."""
    turns = spark.read.parquet(f"{tables_dir}/conversations.parquet")
    conv_id = F.col("conv_id")
    return prefix_trie(turns, conv_id - conv_id % FAMILY, F.crc32(conv_id.cast("string")) % HEAD_TURNS)
