"""Resampling documents towards the distribution of a target corpus.

Word n-grams are hashed into buckets. A bucket's gain is how much more common it is in the target than in
the documents, on a log scale, and a document's weight is the mean gain of its n-grams. Gumbel noise drawn from
the id is added to the weight, so the highest scores are a sample without replacement by weight, and the
same one on every run.

Texts are counted a batch at a time: a batch is joined into one text with a sentinel between documents,
one pass of a regular expression finds all words, and their offsets tell which document each belongs to.
N-grams whose first and last word lie in different documents are masked.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.session import ship_package
from loadlens.sinks.store import write_snapshot

MAX_N = 1
BUCKETS = 10_000
SHARE = 0.1
LEAST_WORDS = 20
SEED = 2024
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Words whose n-grams are held at once.
_STEP_WORDS = 1 << 19


def hashed_ngrams(texts: list[str | None], max_n: int = MAX_N,
                  buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(n, document number, bucket) of all n-grams of up to ``max_n`` words, in steps of bounded size.

    A-Z count as a-z; all other ASCII characters but digits and a-z separate words.
    """
    encoded = [(text or "").encode("utf-8", "surrogatepass").lower() for text in texts]
    offsets = np.cumsum([0] + [len(text) + 1 for text in encoded])
    matches = _WORD.finditer(b"\n".join(encoded))
    words, starts = [], np.empty(0, dtype=np.int64)
    while found := [(match.start(), match[0]) for match in islice(matches, _STEP_WORDS)]:
        carried = len(words)
        words += [word for _, word in found]
        starts = np.append(starts, np.fromiter((start for start, _ in found), np.int64, len(found)))
        documents = np.searchsorted(offsets, starts, side="right") - 1
        for n in range(1, max_n + 1):
            first = max(0, carried - n + 1)
            grams = words[first:] if n == 1 else [b" ".join(words[k:k + n]) for k in range(first, len(words) - n + 1)]
            hashes = np.fromiter(map(crc32, grams), np.int64, len(grams)) % buckets
            within = documents[first:first + len(grams)] == documents[first + n - 1:first + n - 1 + len(grams)]
            yield n, documents[first:first + len(grams)][within], hashes[within]
        kept = max(0, len(words) - max_n + 1)
        words, starts = words[kept:], starts[kept:]


def bucket_counts(docs: DataFrame, text: str = "text", max_n: int = MAX_N, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; the driver gets one number per bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, hashes in hashed_ngrams(batch["text"], max_n, buckets):
                total += np.bincount(hashes, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets, dtype=np.int64)
    rows = (docs.select(F.col(text).alias("text")).dropna().mapInPandas(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n")).collect())
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and documents."""
    ours, theirs = float(docs.sum() + len(docs)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * ours / ((s + 1.0) * theirs)))
                     for s, t in zip(docs.tolist(), target.tolist())], dtype=np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, text: str = "text", max_n: int = MAX_N,
                       buckets: int = BUCKETS) -> DataFrame:
    """Add n_words, n_features (n-grams) and weight, the floored mean gain; 0 for texts without words."""
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text, max_n, buckets), bucket_counts(target, text, max_n, buckets))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        words, features, total = (np.zeros(len(texts), dtype=np.int64) for _ in range(3))
        for n, documents, hashes in hashed_ngrams(texts, max_n, buckets):
            counts = np.bincount(documents, minlength=len(texts))
            features += counts
            if n == 1:
                words += counts
            total += np.bincount(documents, weights=gains[hashes], minlength=len(texts)).astype(np.int64)
        return pd.DataFrame({"n_words": words, "n_features": features, "weight": total // np.maximum(features, 1)})

    added = ("n_words", "n_features", "weight")
    return (docs.drop(*added).withColumn("weighed", weigh(text))
            .select("*", *[f"weighed.{name}" for name in added]).drop("weighed"))


def resample(docs: DataFrame, target: DataFrame, share: float = SHARE, least_words: int = LEAST_WORDS,
             seed: int = SEED, text: str = "text", doc_id: str = "doc_id", max_n: int = MAX_N,
             buckets: int = BUCKETS) -> DataFrame:
    """Draw ``share`` of the documents with at least ``least_words`` words, those most like the target first.

    Returns doc_id, n_features, weight, score and rank for every row; rank runs from 1 in the order of falling
    score, then rising id, and is null for documents not drawn. Repeated rows take part one by one, in no
    fixed order among themselves; rows without an id share one draw of noise. An empty target gives every
    document weights by rarity alone.
    """
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = importance_weights(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                 target.select(F.col(text).alias("text")), "text", max_n, buckets)
    scored = write_snapshot(docs.sparkSession, weighed.select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
        (F.col("n_words") >= least_words).alias("eligible")), "resampling")
    # Scores are whole numbers of a narrow range, so one row per score is few enough for one task to order.
    counts = scored.filter("eligible").groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"))
    drawn = math.floor(round(share * (counts.agg(F.sum("n")).first()[0] or 0), 6))
    place = F.col("before") + F.row_number().over(Window.partitionBy("score", "eligible").orderBy("doc_id"))
    return (scored.join(before, "score", "left").withColumn("place", place)
            .select("doc_id", "n_features", "weight", "score",
                    F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place")).alias("rank")))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's wording, and its rank if it was drawn."""
    docs, target = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target)
