"""Text quality by nearest-neighbour voting in a latent semantic space.

A text becomes two sets of counts, weighted by rarity: its words, hashed into buckets, and style terms,
which are 3-grams over its character classes (runs collapsed, so word length does not matter) and
repeated words. A singular value decomposition of labelled texts gives the latent directions of each set.
How much words count beside style is learned too: the share with which labelled texts, each judged by
all others, get their own labels best. The labelled vectors are broadcast; their number is bounded by a
parameter.
Every document is compared with all of them by exact cosine products, block by block, and the
labels of the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.folds import held_out
from loadlens.session import ship_package

SHAPE_BUCKETS = 1024
REPEAT_TERMS = 3
WORD_BUCKETS = 4096
#: Latent dimensions of words and of style each.
DIMENSIONS = 32
#: Shares of the similarity that words may have.
WORD_SHARES = (0.1, 0.3, 0.5, 0.7, 0.9)
NEIGHBOURS = 15
#: Most labelled documents to keep as voters; above it a hash sample of ids is used.
MAX_LABELLED_DOCUMENTS = 8192
ACCEPTED = 0.7
#: Texts that are compared with all labelled ones at once.
_BLOCK = 128
_TERMS = SHAPE_BUCKETS + REPEAT_TERMS + WORD_BUCKETS
_PARTS = slice(SHAPE_BUCKETS + REPEAT_TERMS), slice(SHAPE_BUCKETS + REPEAT_TERMS, _TERMS)


@dataclass
class QualityModel:
    spaces: list[tuple[np.ndarray, np.ndarray]]  # of style and words: weight per term, terms x latent dimensions
    word_share: float
    vectors: np.ndarray  # labelled documents x latent dimensions, unit length
    labels: np.ndarray
    prior: float


def _character_classes() -> np.ndarray:
    """Class of each code point of the basic plane: small letter, capital, digit, space, or itself."""
    table = np.arange(1 << 16, dtype=np.uint32)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            table[code] = ord("A") if char.isupper() else ord("a")
        elif char.isdigit():
            table[code] = ord("0")
        elif char != "\n" and char.isspace():
            table[code] = ord(" ")
    return table


_CLASSES: list[np.ndarray] = []


def style_terms(text: str) -> np.ndarray:
    """Square roots of the relative frequency of every style term; zeros for an empty text."""
    if not _CLASSES:
        _CLASSES.append(_character_classes())
    counts = np.zeros(SHAPE_BUCKETS + REPEAT_TERMS, dtype=np.float32)
    words = text.split()
    if not words:
        return counts
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    shape = _CLASSES[0][np.minimum(codes, 0xFFFF)]
    shape = np.concatenate([[32], shape[np.append(True, shape[1:] != shape[:-1])], [32]]).astype(np.uint32)
    grams = (shape[:-2] * np.uint32(0x9E3779B1) + shape[1:-1]) * np.uint32(0x85EBCA6B) + shape[2:]
    grams = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(22)
    counts[:SHAPE_BUCKETS] = np.bincount(grams, minlength=SHAPE_BUCKETS) / len(grams)
    repeated = sum(map(str.__eq__, words, words[1:])) / len(words)
    counts[SHAPE_BUCKETS:] = repeated, (repeated > 0.2) * 0.5, 1 - len(set(words)) / len(words)
    return np.sqrt(counts)


def word_terms(text: str) -> np.ndarray:
    """Square roots of the relative frequency of every word bucket; zeros for an empty text."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    buckets = np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_BUCKETS
    return np.sqrt(np.bincount(buckets, minlength=WORD_BUCKETS) / max(len(words), 1)).astype(np.float32)


def _terms(text: str) -> np.ndarray:
    return np.concatenate([style_terms(text), word_terms(text)])


def _packed(terms: np.ndarray) -> bytes:
    """Places and values of the terms that a text has."""
    used = np.flatnonzero(terms)
    return used.astype(np.uint16).tobytes() + terms[used].astype(np.float16).tobytes()


def _unpacked(packed: list[bytes]) -> np.ndarray:
    terms = np.zeros((len(packed), _TERMS), dtype=np.float32)
    for row, data in zip(terms, packed):
        half = len(data) // 2
        row[np.frombuffer(data[:half], np.uint16)] = np.frombuffer(data[half:], np.float16)
    return terms


def _latent_space(texts: list[bytes], part: slice) -> tuple[np.ndarray, np.ndarray]:
    """Rarity weight of each of these terms, and the leading directions of the weighted counts.

    The directions come from a random projection, sharpened by a few passes over the texts in blocks.
    """
    def blocks() -> Iterator[np.ndarray]:
        return (_unpacked(texts[start:start + _BLOCK])[:, part] for start in range(0, len(texts), _BLOCK))

    scale = np.log((1 + len(texts)) / (1 + sum((block > 0).sum(axis=0) for block in blocks()))).astype(np.float32) + 1
    found = np.random.default_rng(0).standard_normal((len(scale), 2 * DIMENSIONS)).astype(np.float32)
    for _ in range(4):
        weighted = (block * scale for block in blocks())
        found = np.linalg.qr(sum(block.T @ (block @ found) for block in weighted))[0]
    turn = np.linalg.svd(np.vstack([(block * scale) @ found for block in blocks()]), full_matrices=False)[2]
    return scale, (found @ turn.T)[:, :DIMENSIONS].astype(np.float32)


def _place(terms: np.ndarray, spaces: list[tuple[np.ndarray, np.ndarray]], word_share: float) -> np.ndarray:
    """Unit vectors whose cosine is that of the style and that of the words, by their shares."""
    style, words = (_unit((terms[:, part] * scale) @ directions) for part, (scale, directions) in zip(_PARTS, spaces))
    return np.hstack([style * np.sqrt(1 - word_share), words * np.sqrt(word_share)]).astype(np.float32)


def fit_quality_model(docs: DataFrame, text: str = "text", label: str = "quality", doc_id: str = "doc_id",
                      max_documents: int = MAX_LABELLED_DOCUMENTS) -> QualityModel | None:
    """Learn from rows with a text and a label of 0 or 1; None if there are none.

    About ``max_documents`` of them at most are used, chosen by a hash of the id.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    rows = rows.filter("text is not null and label in (0, 1)")
    count = rows.count()
    if not count:
        return None
    if count > max_documents:
        rows = rows.filter(F.pmod(F.xxhash64("id"), F.lit(count)) < max_documents)

    @F.pandas_udf("binary")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([_packed(_terms(value)) for value in texts])

    sample = rows.select("id", "label", terms("text").alias("terms")).toPandas().sort_values("id")
    texts, labels = sample["terms"].tolist(), sample["label"].to_numpy(dtype=np.float32)
    spaces = [_latent_space(texts, part) for part in _PARTS]

    def model(share: float) -> QualityModel:
        vectors = [_place(_unpacked(texts[start:start + _BLOCK]), spaces, share) for start in range(0, len(texts), _BLOCK)]
        return QualityModel(spaces, share, np.vstack(vectors), labels, float(labels.mean()))

    return min(map(model, WORD_SHARES),
               key=lambda fit: np.square(vote(fit, fit.vectors, among_themselves=True) - labels).mean())


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def vote(model: QualityModel, vectors: np.ndarray, among_themselves: bool = False) -> np.ndarray:
    """Similarity-weighted share of label 1 among the nearest labelled vectors, in blocks.

    ``among_themselves`` is for the labelled vectors, none of which then votes for itself.
    """
    nearest = min(NEIGHBOURS, len(model.labels))
    out = np.empty(len(vectors))
    for start in range(0, len(vectors), _BLOCK):
        cosines = vectors[start:start + _BLOCK] @ model.vectors.T
        if among_themselves:
            np.fill_diagonal(cosines[:, start:], 0)
        top = np.argpartition(cosines, -nearest, axis=1)[:, -nearest:]
        weight = np.maximum(np.take_along_axis(cosines, top, axis=1).astype(float), 1e-6) ** 8
        out[start:start + _BLOCK] = (weight * model.labels[top]).sum(axis=1) / weight.sum(axis=1)
    return out


def _scores(docs: DataFrame, model: QualityModel, text: str) -> Column:
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for texts in batches:
            scores = np.empty(len(texts))
            for start in range(0, len(texts), _BLOCK):
                terms = np.stack([_terms(value or "") for value in texts[start:start + _BLOCK]])
                found = vote(known, _place(terms, known.spaces, known.word_share))
                scores[start:start + _BLOCK] = np.where(terms.any(axis=1), found, known.prior)
            yield pd.Series(np.clip(scores, 0, 1))

    return score(F.col(text))


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1), how likely the whole text has label 1.

    Null texts and texts without a word get the share of label 1 among the labelled rows, and so
    does every text (0.5) if there is no model. An input column of that name is replaced.
    """
    return docs.withColumn("quality_score", F.lit(0.5) if model is None else _scores(docs, model, text))


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    return docs.join(labels, "doc_id").filter(~held_out())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the hold-out fold."""
    model = fit_quality_model(_labelled(spark, tables_dir))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return (score_quality(docs, model)
            .select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                    (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose text the labelled examples accept; all columns stay as they are.

    Without labelled examples to learn from, all documents are kept.
    """
    model = fit_quality_model(_labelled(spark, tables_dir))
    return docs if model is None else docs.filter(_scores(docs, model, "text") >= ACCEPTED)
