"""Removal of long passages that already occur earlier in the corpus.

A window of ``2 * BLOCK`` words that occurs twice contains, wherever the earlier copy starts, one of
the non-overlapping ``BLOCK``-word blocks of that copy. So the index holds those blocks only, and
every rolling ``BLOCK``-word window probes it. Hits are extended: all full windows around a hit are
compared by their 64-bit hash (and the bits that choose the bucket), each one that starts earlier
elsewhere is a repeat, and overlapping repeats make up the maximal repeated passages. A false hit only
costs a comparison, so probes travel with 32 bits of their hash.

Both comparisons exchange packed arrays, not rows. What a batch can settle on its own is settled
there: of a passage that it holds many times only one copy travels on, so common passages do not
pile up in one task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.row_keys import ids_are_keys, number_rows, unused_name
from loadlens.session import ship_package

BLOCK = 10
WINDOW = 2 * BLOCK
#: Characters of text whose windows meet in one bucket, on average.
_BUCKET_CHARS = 1 << 23
_CHUNK_WORDS = 1 << 20
_WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")
_PACKED = "bucket int, settled boolean, keys binary, docs binary, starts binary"
_FOUND = "id long, starts binary"


def _rolling(hashes: np.ndarray, factor: int) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial hashes of all BLOCK-word and WINDOW-word windows of a word sequence."""
    sums, width, power = {1: hashes}, 1, {1: factor}
    while width < 16:
        sums[2 * width] = sums[width][:-width] * np.uint64(power[width]) + sums[width][width:]
        power[2 * width] = power[width] ** 2 % (1 << 64)
        width *= 2
    block = sums[8][:-2] * np.uint64(power[2]) + sums[2][8:]
    return block, sums[16][:-4] * np.uint64(power[4]) + sums[4][16:]


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(text: str) -> tuple[np.ndarray, ...] | None:
    """Two independent hashes of each block window, then of each full window; None if too short."""
    words = text.encode("utf-8", "surrogatepass").split()
    if len(words) < WINDOW:
        return None
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    with np.errstate(over="ignore"):
        one, two = _rolling(hashes, 0x9E3779B97F4A7C15), _rolling(_mix(hashes), 0xC2B2AE3D27D4EB4F)
        return _mix(one[0]), _mix(two[0]), _mix(one[1]), _mix(two[1])


def _planes(values: np.ndarray) -> bytes:
    """Differences between neighbours, byte plane by byte plane, which compresses well."""
    return np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(kind).ravel(), dtype=kind)


def _groups(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by key, document and start; and where each key's run begins in that order."""
    order = np.lexsort((starts, docs, keys))
    ordered = keys[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))


def block_hits(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries hit an indexed block, and which must travel on to meet other batches.

    A start divisible by BLOCK is an indexed block; it takes a second entry to make a hit. Of a
    key with hits one indexed entry stands for all.
    """
    order, begin = _groups(keys, docs, starts)
    counts = np.diff(np.append(begin, len(order)))
    indexed = starts[order] % BLOCK == 0
    hit = np.repeat((counts > 1) & np.logical_or.reduceat(indexed, begin), counts)
    first = np.minimum.reduceat(np.where(indexed, np.arange(len(order), dtype=np.int32), np.int32(len(order))), begin)
    onward = ~hit
    onward[first[(first < len(order)) & (counts > 1)]] = True
    return order[hit], order[onward]


def window_repeats(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an earlier equal one, and which are the earliest and travel on."""
    order, begin = _groups(keys, docs, starts)
    counts = np.diff(np.append(begin, len(order)))
    later = np.zeros(len(order), dtype=bool)
    for values in (docs[order], starts[order]):
        later |= values != np.repeat(values[begin], counts)
    return order[later], order[~later]


def _exchange(packed: DataFrame, judge: Callable, kind: type) -> DataFrame:
    """Bring equal keys together and return the starts that ``judge`` finds, per document."""

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for settled, part in rows.groupby("settled"):
            docs = np.concatenate([_values(data, np.int64) for data in part["docs"]])
            starts = np.concatenate([_values(data, np.int32) for data in part["starts"]])
            if not settled:
                keys = np.concatenate([np.frombuffer(data, kind) for data in part["keys"]])
                found = judge(keys, docs, starts)[0]
                docs, starts = docs[found], starts[found]
            out += _by_document(docs, starts)
        return pd.DataFrame(out, columns=["id", "starts"])

    return packed.groupBy("bucket").applyInPandas(settle, _FOUND)


def _by_document(docs: np.ndarray, starts: np.ndarray) -> list[tuple[int, bytes]]:
    if not len(docs):
        return []
    order = np.argsort(docs, kind="stable")
    docs, starts = docs[order], starts[order]
    begin = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    return [(int(docs[at]), part.tobytes()) for at, part in zip(begin, np.split(starts, begin[1:]))]


def _pack(parts: list[tuple], judge: Callable, buckets: int, kind: type) -> pd.DataFrame:
    """Settle a chunk of (keys, second hashes, doc id, starts) and pack the rest by bucket; empties ``parts``."""
    keys = np.concatenate([part[0] for part in parts])
    bucket = (np.concatenate([part[1] for part in parts]) % np.uint64(buckets)).astype(np.int32)
    docs = np.repeat(np.array([part[2] for part in parts], np.int64), [len(part[0]) for part in parts])
    starts = np.concatenate([part[3] for part in parts]).astype(np.int32, copy=False)
    parts.clear()  # the search needs the room
    found, onward = judge(keys, docs, starts)
    rows = [(int(docs[found[0]] % buckets), True, b"", _planes(docs[found]), _planes(starts[found]))] if len(found) else []
    onward = np.sort(onward)
    onward = onward[np.argsort(bucket[onward], kind="stable")]
    begin = np.flatnonzero(np.append(True, np.diff(bucket[onward]) != 0)) if len(onward) else []
    for part in np.split(onward, begin[1:]) if len(onward) else []:
        rows.append((int(bucket[part[0]]), False, keys[part].astype(kind).tobytes(), _planes(docs[part]), _planes(starts[part])))
    return pd.DataFrame(rows, columns=["bucket", "settled", "keys", "docs", "starts"])


def _packed(parts: Iterator[tuple], judge: Callable, buckets: int, kind: type) -> Iterator[pd.DataFrame]:
    chunk, size = [], 0
    for part in parts:
        chunk.append(part)
        size += len(part[0])
        if size >= _CHUNK_WORDS:
            yield _pack(chunk, judge, buckets, kind)
            chunk, size = [], 0
    if chunk:
        yield _pack(chunk, judge, buckets, kind)


def _usable(batch: pd.DataFrame, *columns: str) -> Iterator[tuple]:
    """The batch's rows without a null in these columns, ids as whole numbers."""
    for row in zip(*(batch[column] for column in columns)):
        if not any(value is None or value != value for value in row if not isinstance(value, np.ndarray)):
            yield int(row[0]), *row[1:]


def repeated_windows(docs: DataFrame, buckets: int) -> DataFrame:
    """(id, starts): the window starts of each document whose word sequence also starts earlier.

    ``docs`` has ``id`` and ``text``. Earlier means a smaller id, or an earlier start in the same
    document.
    """

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def parts() -> Iterator[tuple]:
            for batch in batches:
                for doc, text in _usable(batch, "id", "text"):
                    if hashes := window_hashes(text):
                        yield hashes[0], hashes[1], doc, np.arange(len(hashes[0]), dtype=np.int32)
        return _packed(parts(), block_hits, buckets, np.uint32)

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def parts() -> Iterator[tuple]:
            for batch in batches:
                for doc, text, hits in _usable(batch, "id", "text", "hits"):
                    hashes = window_hashes(text)
                    near = np.zeros(len(hashes[2]) + WINDOW + 1, dtype=np.int32)
                    at = np.unique(np.frombuffer(b"".join(hits), np.int32))
                    np.add.at(near, np.maximum(at - BLOCK, 0), 1)
                    np.add.at(near, at + 1, -1)
                    starts = np.flatnonzero(np.cumsum(near)[:len(hashes[2])])
                    yield hashes[2][starts], hashes[3][starts], doc, starts.astype(np.int32)
        return _packed(parts(), window_repeats, buckets, np.uint64)

    hits = (_exchange(docs.mapInPandas(probe, _PACKED), block_hits, np.uint32)
            .groupBy("id").agg(F.collect_list("starts").alias("hits")))
    around = docs.join(hits, "id", "left").select("id", "text", "hits")
    return _exchange(around.mapInPandas(extend, _PACKED), window_repeats, np.uint64)


def cut(text: str, starts: np.ndarray) -> tuple[str, int]:
    """The text without the words of the windows at ``starts``, and how many words that removes.

    Words that stay keep the white space after them.
    """
    words = _WORD.findall(text.encode("utf-8", "surrogatepass"))
    edges = np.zeros(len(words) + 1, dtype=np.int32)
    starts = np.unique(starts)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    covered = np.cumsum(edges[:-1]) > 0
    kept = b"".join(word for word, gone in zip(words, covered.tolist()) if not gone)
    return kept.decode("utf-8", "surrogatepass").strip(" \t\n\v\f\r"), int(covered.sum())


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Cut every word covered by a WINDOW-word window that also starts earlier in the corpus.

    Returns all columns with the new text in place, plus ``n_removed``. Windows are judged on the
    input, not on what is left. Texts without repeats stay as they are, null ones too. Rows that
    share an id are documents of their own, in an order that their texts decide; so of equal rows one
    stays whole. Rows without an id come last.
    """
    ship_package(docs.sparkSession)
    key = unused_name(docs, "row_key")
    if ids_are_keys(docs, doc_id):
        rows, carried = docs.withColumn(key, F.col(doc_id).cast("long")), {doc_id: F.col("id").cast(docs.schema[doc_id].dataType)}
    else:
        rows, carried = number_rows(docs, key, doc_id, text), {}
    others = [name for name in docs.columns if name not in (text, "n_removed", *carried)]
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    # One shuffle by key serves the search, the extension and the cutting, if no other column needs its own.
    keyed = rows.select(F.col(key).alias("id"), F.col(text).alias("text"),
                        *[F.col(name).alias(f"other_{k}") for k, name in enumerate(others)]).repartition("id")
    repeats = (repeated_windows(keyed.select("id", "text"), max(64, chars // _BUCKET_CHARS))
               .groupBy("id").agg(F.collect_list("starts").alias("starts")))

    @F.pandas_udf("text string, n_removed long")
    def shortened(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = [(value, 0) if starts is None or value is None else
               cut(value, np.frombuffer(b"".join(starts), np.int32)) for value, starts in zip(texts, found)]
        return pd.DataFrame(out, columns=["text", "n_removed"])

    found = keyed.join(repeats, "id", "left").withColumn("cut", shortened("text", "starts"))
    new = carried | {text: F.col("cut.text")} | {name: F.col(f"other_{k}") for k, name in enumerate(others)}
    return found.select(*[new[name].alias(name) for name in docs.columns if name in new], "cut.n_removed")


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats, and a digest of the words kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " ")
    kept = F.trim(kept)
    words = F.when(kept == "", 0).otherwise(F.length(kept) - F.length(F.translate(kept, " ", "")) + 1)
    return remove_repeats(docs).select("doc_id", (words + F.col("n_removed")).cast("long").alias("n_words"),
                                       "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without repeated passages; those left without a word go, unless they had none."""
    cut_docs = remove_repeats(docs).filter("n_removed = 0 or length(text) > 0").drop("n_removed")
    return cut_docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
