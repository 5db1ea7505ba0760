"""Packing documents into training sequences of several permitted lengths.

Documents are dealt into many small shards by a hash, or in the order of the table where that order is
a curriculum; each shard is packed on its own, so work and memory per task do not depend on the corpus
size. Within a shard the longest pieces come first and each goes to the open sequence that it fills best. If
none has room, a new one is opened with the length whose cost per word is lowest, given the words still
to place. A sequence costs a fixed amount, its length, and attention, which grows with the square of the
length. In the end each sequence gets the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.session import ship_package

LENGTHS = (512, 1024, 2048, 4096, 8192)
#: Fixed cost of a sequence, in words.
SEQUENCE_COST = 256
#: Length at which attention costs as much as all else.
ATTENTION_LENGTH = 6144
_SHARD_BYTES = 1 << 20
_WORD = re.compile(r"[^ \t-\r]+[ \t-\r]*")


def best_fit(sizes: list[int], lengths: tuple[int, ...] = LENGTHS,
             sequence_cost: int = SEQUENCE_COST) -> tuple[list[tuple[int, int]], list[int]]:
    """Place pieces (each from 1 to the longest length) into sequences.

    Returns (sequence, offset) per piece, in input order, and the length of each sequence.
    """
    lengths = tuple(sorted(lengths))
    places: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    opened: list[int] = []
    used: list[int] = []
    room: list[tuple[int, int]] = []  # (free words, sequence), sorted
    left = sum(sizes)
    for piece in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        size = sizes[piece]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, sequence = room.pop(at)
        else:
            free = min((length for length in lengths if length >= size),
                       key=lambda length: ((sequence_cost + length + length ** 2 / ATTENTION_LENGTH) / min(length, left),
                                           length))
            sequence = len(opened)
            opened.append(free)
            used.append(0)
        places[piece] = sequence, used[sequence]
        used[sequence] += size
        left -= size
        if free > size:
            insort(room, (free - size, sequence))
    return places, [next(length for length in lengths if length >= words) for words in used]


def _hash_shards(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Add ``shard`` by a hash of the row, and ``place`` 0."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shard = F.pmod(F.xxhash64(doc_id, text), F.lit(size // _SHARD_BYTES + 1))
    return docs.select(shard.alias("shard"), F.lit(0).cast("long").alias("place"), doc_id, text)


def _ordered_shards(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Add ``shard``, a range of neighbouring rows, and ``place``, the row's number in its file."""
    rows = docs.select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"), doc_id, text)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("file").agg(F.count("*").alias("n"), F.sum(F.octet_length(text)).alias("size"))
             .withColumn("shards", F.floor(F.coalesce("size", F.lit(0)) / _SHARD_BYTES) + 1)
             .withColumn("first", F.coalesce(F.sum("shards").over(before), F.lit(0))))
    shard = F.col("first") + F.floor(F.col("place") * F.col("shards") / F.col("n"))
    return rows.join(files, "file").select(shard.alias("shard"), "place", doc_id, text)


def pack_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   lengths: tuple[int, ...] = LENGTHS, in_order: bool = False) -> DataFrame:
    """One row per piece of text: its sequence, that sequence's length, and its place in it.

    Returns doc_id, piece (from 0), sequence_id, sequence_length, offset and n_words (in words) and
    the piece's text. Documents longer than the longest length are split between words; no word is
    lost. A null text or one without words takes no room: one row, with a null sequence.
    Repeated rows are packed as often as they occur.

    With ``in_order``, which needs a table read from files, neighbours are packed together and sequences
    are numbered in the table's order, by the mean place of their pieces. Copies of a row then never share
    a sequence: those that meet in a shard are packed apart.
    """
    ship_package(docs.sparkSession)
    longest = max(lengths)
    shards = _ordered_shards(docs, text, doc_id) if in_order else _hash_shards(docs, text, doc_id)

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        pieces, copies = [], Counter()
        for place, doc, value in group.sort_values(["place", "doc_id", "text"])[["place", "doc_id", "text"]].itertuples(index=False):
            count = len((value or "").encode("utf-8", "surrogatepass").split())
            copy = copies[doc, value] if in_order else 0
            copies[doc, value] += 1
            if count <= longest:
                pieces.append((copy, place, doc, 0, count, value))
                continue
            words = _WORD.findall(value)
            pieces += [(copy, place, doc, k, min(longest, count - start), "".join(words[start:start + longest]))
                       for k, start in enumerate(range(0, count, longest))]
        placed, places, opened = [], [], []
        for _, together in groupby(sorted((piece for piece in pieces if piece[4]), key=itemgetter(0)), itemgetter(0)):
            together = list(together)
            fitted, lengths_of = best_fit([piece[4] for piece in together], lengths)
            placed += together
            places += [(len(opened) + sequence, offset) for sequence, offset in fitted]
            opened += lengths_of
        number = _by_mean_place([sequence for sequence, _ in places], [piece[1] for piece in placed])
        rows = [(doc, k, (key[0] << 24) + number[sequence], opened[sequence], offset, count, value)
                for (_, _, doc, k, count, value), (sequence, offset) in zip(placed, places)]
        rows += [(doc, k, None, None, None, 0, value) for _, _, doc, k, count, value in pieces if not count]
        out = pd.DataFrame(rows, columns=["doc_id", "piece", "sequence_id", "sequence_length", "offset",
                                          "n_words", "text"])
        return out.astype({"sequence_id": "Int64", "sequence_length": "Int32", "offset": "Int32"})

    kind = docs.schema[doc_id].dataType.simpleString()
    named = shards.select("shard", "place", F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return named.groupBy("shard").applyInPandas(
        pack, f"doc_id {kind}, piece int, sequence_id long, sequence_length int, offset int, n_words int, text string")


def _by_mean_place(sequences: list[int], places: list[int]) -> list[int]:
    """A new number for every sequence, rising with the mean place of its pieces."""
    sequences = np.array(sequences, dtype=np.int64)
    order = np.argsort(np.bincount(sequences, weights=places) / np.maximum(np.bincount(sequences), 1), kind="stable")
    return np.argsort(order, kind="stable").tolist()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def pack_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The given documents packed into training sequences, in the order in which they are stored.

    A table that was not read from files has no order to keep.
    """
    return pack_documents(docs, in_order=bool(docs.inputFiles()))
