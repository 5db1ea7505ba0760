"""Benchmark passages inside training texts, found with FM-indexes.

The texts of a task are cut into shards and each shard gets an FM-index over its words: the
Burrows-Wheeler transform of its suffix order, held as a wavelet matrix, whose bit ranks answer how often a
word occurs before a row. Each test phrase is searched from its last word to its first; the rows that remain
are its occurrences. Every few words a row keeps its place in the text, from which the places of all other
rows follow. Overlapping occurrences are merged into spans of words to remove.

A phrase is a window of consecutive words of a benchmark item, or a whole item that is shorter. Words that
no phrase has break the text, and what lies between two breaks is indexed if a phrase could fit in.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.session import ship_package
from loadlens.sinks.store import write_snapshot

WINDOW_WORDS = 10
#: Characters of benchmark text that are searched together; more take further passes over the texts.
BLOCK_CHARS = 1 << 22
SHARD_WORDS = 1 << 20
_SAMPLE = 16
_PIECE_BYTES = 1 << 22
_OVERLAP = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"

#: A-Z become a-z; all other ASCII characters but digits and a-z separate words.
_FOLD = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+[^0-9A-Za-z\x80-\xff]*")


def _words(text: str) -> Iterator[list[bytes]]:
    """The folded words of a text, a few megabytes at a time."""
    data, start = text.encode("utf-8", "surrogatepass").translate(_FOLD), 0
    while start < len(data):
        end = data.find(b" ", start + _PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; every 0 is smaller than all words, and than later zeros.

    Suffixes are sorted by twice as many words each time, as long as some are equal.
    """
    breaks = codes == 0
    rank, ahead = np.where(breaks, np.cumsum(breaks), codes + np.int64(breaks.sum())), 1
    order = np.argsort(rank, kind="stable")
    rank[order] = np.cumsum(np.append(0, np.diff(rank[order]) != 0))
    while rank[order[-1]] < len(codes) - 1:
        following = np.append(rank[ahead:] + 1, np.zeros(min(ahead, len(rank)), dtype=np.int64))
        keys = rank * (len(codes) + 1) + following
        order = np.argsort(keys)
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.append(0, np.diff(keys[order]) != 0))
        ahead *= 2
    return order


class FMIndex:
    """Full-text index over words coded 1 to ``n_codes``; ``codes`` ends with a 0, and zeros match nothing."""

    def __init__(self, codes: np.ndarray, n_codes: int):
        order = suffix_order(codes)
        row_codes = codes[order - 1]
        self.size = len(codes)
        sampled = (order % _SAMPLE == 0) | (row_codes == 0)
        self.sampled, self.sample_rank, self.places = sampled, np.cumsum(sampled) - 1, order[sampled]
        self.levels = []
        top = n_codes.bit_length()
        for bit in reversed(range(top)):
            ones = (row_codes >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, dtype=bool)), bitorder="little").view("<u8")
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.levels.append((bit, packed, before, len(ones) - int(before[-1])))
            row_codes = np.concatenate([row_codes[~ones], row_codes[ones]])
        counts = np.bincount(codes, minlength=1 << top)
        self.first = np.cumsum(counts) - counts
        self.offset = self.first - self._descend(np.zeros(1 << top, dtype=np.int64), np.arange(1 << top))[0]

    def _descend(self, rows: np.ndarray, words: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Follow rows through the wavelet levels, by the bits of ``words`` or else by those of the rows."""
        read = np.zeros(len(rows), dtype=np.int64)
        for bit, packed, before, zeros in self.levels:
            block, low = packed[rows >> 6], (rows & 63).astype(np.uint64)
            ones = before[rows >> 6] + np.bitwise_count(block & ((np.uint64(1) << low) - np.uint64(1)))
            one = (block >> low & np.uint64(1) if words is None else words >> bit & 1).astype(np.int64)
            rows = np.where(one == 1, zeros + ones, rows - ones)
            read |= one << bit
        return rows, read

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end of the rows that start with each phrase (one per line, 0 before short ones)."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.size)
        for words in phrases.T[::-1]:
            active = np.flatnonzero((high > low) & (words > 0))
            for edge in (low, high):
                edge[active] = self.offset[words[active]] + self._descend(edge[active], words[active])[0]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of these rows start."""
        places, waiting, steps = np.empty(len(rows), dtype=np.int64), np.arange(len(rows)), 0
        while len(waiting):
            known = self.sampled[rows]
            places[waiting[known]] = self.places[self.sample_rank[rows[known]]] + steps
            waiting, (rows, words) = waiting[~known], self._descend(rows[~known])
            rows, steps = rows + self.offset[words], steps + 1
        return places


class Phrases:
    """The distinct windows of some benchmark items, and which items have each."""

    def __init__(self, items: list[tuple[str | None, str]], width: int):
        self.codes, self.width, self.names = {}, width, [name for name, _ in items]
        windows, owners = [np.empty((0, width), dtype=np.int32)], []
        for item, (_, text) in enumerate(items):
            words = [self.codes.setdefault(word, len(self.codes) + 1) for part in _words(text) for word in part]
            if words:
                padded = np.array([0] * (width - len(words)) + words, dtype=np.int32)
                windows.append(np.lib.stride_tricks.sliding_window_view(padded, width))
                owners.append(np.full(len(windows[-1]), item))
        self.lines, line = np.unique(np.concatenate(windows), axis=0, return_inverse=True)
        self.lengths = np.count_nonzero(self.lines, axis=1)
        owner = np.concatenate(owners) if owners else line
        order = np.lexsort((owner, line))
        self.owners, self.begin = owner[order], np.searchsorted(line[order], np.arange(len(self.lines) + 1))

    def encode(self, text: str) -> np.ndarray:
        """The codes of a text's words; 0 for words that no phrase has."""
        parts = [np.fromiter((self.codes.get(word, 0) for word in part), np.int32, len(part)) for part in _words(text)]
        return np.concatenate(parts) if parts else np.empty(0, dtype=np.int32)

    def items(self, lines: np.ndarray) -> list[str]:
        """Names of the items that have any of these phrases."""
        found = {owner for line in np.unique(lines) for owner in self.owners[self.begin[line]:self.begin[line + 1]].tolist()}
        return sorted({self.names[owner] for owner in found} - {None})


def _long_runs(codes: np.ndarray, least: int) -> np.ndarray:
    """Places of the words in runs of at least ``least`` known words, and of the break after each run."""
    edges = np.flatnonzero(np.concatenate([[True], codes == 0, [True]]))
    runs = np.diff(edges)
    return np.flatnonzero(np.repeat(runs > least, runs))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite spans that overlap or touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1])[:len(starts)])
    return starts[first], reach[np.append(first[1:], len(starts)) - 1] if len(first) else reach


def search_texts(texts: list[str | None], phrases: Phrases) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[str]]]:
    """Per text: its words, starts and ends of the merged spans that phrases cover, and the items found.

    A text longer than a shard is searched in stretches that overlap by a window less one word.
    """
    bases, base, shard, held, found = [], 0, [], 0, []
    least = int(phrases.lengths.min(initial=phrases.width))

    def search_shard() -> None:
        codes, places = (np.concatenate(part) for part in zip(*shard))
        index = FMIndex(codes, len(phrases.codes))
        low, high = index.search(phrases.lines)
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        found.append((np.repeat(np.arange(len(counts)), counts), places[index.locate(rows)]))

    for text in texts:
        codes = phrases.encode(text or "")
        bases.append(base)
        for start in range(0, len(codes), SHARD_WORDS):
            stretch = codes[start:start + SHARD_WORDS + phrases.width - 1]
            places = _long_runs(stretch, least)
            if len(places):
                shard.append((np.append(stretch, np.int32(0))[places], places + (base + start)))
                held += len(places)
            if held >= SHARD_WORDS:
                search_shard()
                shard, held = [], 0
        base += len(codes) + 1
    if shard:
        search_shard()
    bases = np.array([*bases, base])
    lines, places = (np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, dtype=np.int64),) * 2
    order = np.argsort(places, kind="stable")
    lines, places = lines[order], places[order]
    starts, ends = merge_spans(places, places + phrases.lengths[lines])
    hits, spans = np.searchsorted(places, bases), np.searchsorted(starts, bases)
    for row, base in enumerate(bases[:-1]):
        span = slice(spans[row], spans[row + 1])
        yield (int(bases[row + 1] - base - 1), starts[span] - base, ends[span] - base,
               phrases.items(lines[hits[row]:hits[row + 1]]) if hits[row] < hits[row + 1] else [])


def _search(phrases: Broadcast) -> Callable:
    """Search one block of phrases and add what it finds to the spans and items known before."""

    @F.pandas_udf(_OVERLAP)
    def search(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        out = []
        for (n_words, starts, ends, names), known, others in zip(search_texts(texts, phrases.value), spans, items):
            if known is not None:
                starts, ends = merge_spans(np.append(starts, [span["start"] for span in known]).astype(np.int64),
                                           np.append(ends, [span["end"] for span in known]).astype(np.int64))
                names = sorted({*names, *others})
            out.append((n_words, [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())], names))
        return pd.DataFrame(out, columns=["n_words", "spans", "items"])

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``overlap`` to every row: n_words, the ``spans`` of words (from 0, end excluded) that benchmark
    phrases cover, and the ids of the ``items`` they come from, as sorted distinct strings.

    A null text has no words, and an item without words no phrase. Items without an id count for spans
    only. Benchmarks beyond BLOCK_CHARS are searched in several passes, each of which is written.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).dropna(
        subset=["text"]).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    found = docs.withColumn("overlap", F.from_json(F.lit(None), _OVERLAP))
    for block in range(blocks):
        held = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        phrases = spark.sparkContext.broadcast(Phrases([tuple(row) for row in held], width))
        if block:
            found = write_snapshot(spark, found, "benchmark-passages")
        found = found.withColumn("overlap", _search(phrases)(text, "overlap.spans", "overlap.items"))
    return found


def cut_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, text: str = "text") -> DataFrame:
    """The documents without the words that benchmark phrases cover; all other text stays as it is.

    A word goes with what separates it from the next. Documents of which nothing is left keep an empty text.
    """

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without(value, found) if len(found) else value for value, found in zip(texts, spans)])

    return find_passages(docs, benchmark, width, text).withColumn(text, shortened(text, "overlap.spans")).drop("overlap")


def _without(text: str, spans: list[dict]) -> str:
    data = text.encode("utf-8", "surrogatepass")
    edges = np.array([match.start() for match in _WORD.finditer(data)] + [len(data)])
    kept, at = [], 0
    for span in spans:
        kept.append(data[at:edges[span["start"]]])
        at = edges[span["end"]]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words stand in benchmark passages, and from how many items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    n_hit = F.aggregate("overlap.spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return (found.select("doc_id", "overlap.n_words", n_hit.alias("n_hit"), "overlap.items")
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
