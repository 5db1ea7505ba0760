"""Near duplicates by SimHash fingerprints, searched with BK-trees.

Two fingerprints that differ in at most r bits agree in at least one of r + 1 fixed blocks of bits.
So the distinct fingerprints are sharded by (block number, block value), and each shard gets a
BK-tree: every child hangs below its parent under their integer Hamming distance, and a search
within r follows only edges whose distance is within r of the distance to the parent. A shard too
large for one tree is cut into pages, and each page's tree is sent to every page of the shard.
Shards answer with one link per fingerprint to its local group, never with all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.components import connected_components
from loadlens.llm.row_keys import unused_name, with_row_key
from loadlens.session import ship_package
from loadlens.sinks.store import write_snapshot

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Fingerprints per tree at most, apart from the spread of hashing.
PAGE = 4096
_QUERIES = 512


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: each bit is the majority over the hashes of all word shingles.

    Words are separated by ASCII white space, A-Z count as a-z, repeats count. A text with fewer
    words than a shingle is one shingle; a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, simhash) per row; the fingerprint's 64 bits as a BIGINT."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(value, shingle_words) for value in texts], dtype=np.uint64)
                         .view(np.int64))

    return docs.select(F.col(doc_id).alias("doc_id"), hashed(F.col(text)).alias("simhash"))


class BKTree:
    """Distinct 64-bit values; the children of a node are keyed by their Hamming distance to it."""

    def __init__(self, values: np.ndarray):
        self.values = values
        keys, children = [], []
        waiting = np.arange(1, len(values))
        parent = np.zeros(len(waiting), dtype=np.int64)
        while len(waiting):
            distance = np.bitwise_count(values[waiting] ^ values[parent]).astype(np.int64)
            edge, first, group = np.unique(parent * 65 + distance, return_index=True, return_inverse=True)
            keys.append(edge)
            children.append(waiting[first])
            rest = np.ones(len(waiting), dtype=bool)
            rest[first] = False
            waiting, parent = waiting[rest], waiting[first][group][rest]
        order = np.argsort(np.concatenate(keys)) if keys else []
        self.keys = np.concatenate(keys)[order] if keys else np.empty(0, dtype=np.int64)
        self.children = np.concatenate(children)[order] if keys else np.empty(0, dtype=np.int64)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(query index, value index) of all pairs at most ``radius`` bits apart."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        query = np.arange(len(queries))
        node = np.zeros(len(queries), dtype=np.int64)
        while len(query):
            distance = np.bitwise_count(queries[query] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            found.append((query[near], node[near]))
            steps = []
            for change in range(-radius, radius + 1):
                key = node * 65 + distance + change
                at = np.minimum(np.searchsorted(self.keys, key), max(len(self.keys) - 1, 0))
                there = (distance + change > 0) & (self.keys[at] == key) if len(self.keys) else near & False
                steps.append((query[there], self.children[at[there]]))
            query, node = (np.concatenate(part) for part in zip(*steps))
        return tuple(np.concatenate(part) for part in zip(*found))


def _join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups (least index of each) of the linked indices a and b."""
    while True:
        low = np.minimum(group[a], group[b])
        merged = group.copy()
        for side in (group[a], group[b], a, b):
            np.minimum.at(merged, side, low)
        merged = merged[merged]
        if (merged == group).all():
            return group
        group = merged


def link_pages(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``radius`` between two pages: one per value at most."""
    values = np.unique(np.concatenate([left, right]))
    tree, place = BKTree(right), np.searchsorted(values, right)
    group = np.arange(len(values))
    for start in range(0, len(left), _QUERIES):
        queries = left[start:start + _QUERIES]
        query, node = tree.within(queries, radius)
        group = _join_groups(group, np.searchsorted(values, queries)[query], place[node])
    linked = group != np.arange(len(values))
    return values[linked], values[group[linked]]


def _blocks(radius: int) -> Column:
    """The value's radius + 1 blocks of bits."""
    edges = [round(64 * k / (radius + 1)) for k in range(radius + 2)]
    return F.array(*[F.shiftrightunsigned("simhash", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
                     for low, high in zip(edges, edges[1:])])


def near_links(values: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct ``simhash`` values within ``radius`` bits (below 64)."""
    keyed = values.select("simhash", F.posexplode(_blocks(radius)).alias("block", "value"))
    shards = keyed.groupBy("block", "value").agg(F.count("*").alias("n")).filter("n > 1")
    pages = (keyed.join(shards, ["block", "value"])
             .withColumn("pages", F.ceil(F.col("n") / PAGE).cast("int"))
             .withColumn("page", F.pmod(F.xxhash64("simhash"), F.col("pages")).cast("int"))
             .groupBy("block", "value", "pages", "page").agg(F.collect_list("simhash").alias("members")))
    other = F.explode(F.expr("sequence(0, pages - 1)"))
    pairs = (pages.withColumn("other", other)
             .groupBy("block", "value", F.least("page", "other").alias("low"), F.greatest("page", "other").alias("high"))
             .agg(F.min_by("members", "page").alias("left"), F.max_by("members", "page").alias("right")))

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def links(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for one, two in zip(left, right):
            a, b = link_pages(np.asarray(one).view(np.uint64), np.asarray(two).view(np.uint64), radius)
            out.append([{"a": x, "b": y} for x, y in zip(a.view(np.int64).tolist(), b.view(np.int64).tolist())])
        return pd.Series(out)

    return pairs.select(F.explode(links("left", "right")).alias("link")).select("link.*").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, simhash, component_id) per row: groups linked by at most ``radius`` differing bits.

    ``component_id`` is the least id in the group. Texts without words share fingerprint 0 and link
    like any other. Repeated rows stay repeated; null ids get their group but never name one.
    """
    spark = docs.sparkSession
    hashed = write_snapshot(spark, fingerprints(docs, text, doc_id, shingle_words), "simhash")
    values = hashed.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(values, radius))
    rooted = (values.join(roots, values["simhash"] == roots["node"], "left")
              .select("simhash", "first_id", F.coalesce("root", "simhash").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return hashed.join(rooted.join(least, "root").select("simhash", "component_id"), "simhash")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                                        "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the least id; all columns stay.

    Rows that share an id, or have none, are documents of their own; of equal rows one stays.
    """
    key = unused_name(docs, "row_key")
    keyed = with_row_key(docs, key)
    dropped = near_duplicates(keyed, doc_id=key).filter("doc_id <> component_id").select(F.col("doc_id").alias(key))
    return keyed.join(dropped, key, "left_anti").select(*docs.columns)
