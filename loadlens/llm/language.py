"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1 bits. One linear classifier over character n-grams
learns each bit, that is, whether a text belongs to the languages whose codeword has +1 there.
Decoding sums a logistic loss between the bit margins and each codeword; the codeword with the
least loss wins, so single wrong bits are corrected. A small gap to the runner-up is flagged.

Bit classifiers come from per-language n-gram frequencies, which are plain sums over documents:
training is one distributed pass, and only the summed table (languages x n-gram buckets) reaches
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.folds import held_out
from loadlens.session import ship_package

GRAM_BITS = 16
#: Training stops gaining long before this many documents; above it a hash sample of ids is used.
MAX_TRAINING_DOCUMENTS = 200_000
UNDETERMINED = "und"
_GAIN = 5.0
#: Characters whose n-grams are in memory at once.
_PIECE = 1 << 17


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, +1 or -1
    weights: np.ndarray  # n-gram buckets x bits


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all character 2-grams and 3-grams of the lower-cased text, ends included.

    They come piece by piece, so that a very long text needs little memory.
    """
    text = f" {text.lower()} "
    for start in range(0, len(text) - 1, _PIECE):
        codes = np.frombuffer(text[start:start + _PIECE + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
        triples = pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
        grams = np.concatenate([pairs[:_PIECE], triples])
        grams ^= grams >> np.uint32(15)
        yield (grams * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - GRAM_BITS)


def bit_margins(text: str, weights: np.ndarray) -> np.ndarray:
    """Mean weight of the text's n-grams for each bit."""
    total, count = np.zeros(weights.shape[1]), 0
    for grams in gram_buckets(text):
        total += weights[grams].sum(axis=0, dtype=float)
        count += len(grams)
    return total / count


def codewords(count: int) -> np.ndarray:
    """One row of +1/-1 bits per language, any two rows far apart.

    Up to six languages use every way to split them in two; more use the best of many seeded
    random matrices with a length that grows with the logarithm of the count.
    """
    if count <= 1:
        return np.ones((count, 1))
    if count <= 6:
        splits = np.arange(1, 2 ** (count - 1))
        return np.stack([np.where((splits >> row) & 1, 1.0, -1.0) for row in range(count)])
    rng, bits = np.random.default_rng(7), int(np.ceil(10 * np.log2(count)))
    best, best_gap = None, -1.0
    for _ in range(100):
        codes = rng.choice([-1.0, 1.0], size=(count, bits))
        codes[:, np.abs(codes.sum(axis=0)) == count] *= np.where(np.arange(count) % 2, 1.0, -1.0)[:, None]
        gap = bits - (codes @ codes.T - np.eye(count) * 2 * bits).max()
        if gap > best_gap:
            best, best_gap = codes, gap
    return best


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                       max_documents: int = MAX_TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from the rows whose text and language are not null.

    Above ``max_documents`` such rows, about that many are taken by a hash of the id. Each text
    counts with the square root of its length, so a few very long ones do not decide. With no
    rows to learn from, the model knows no language and predicts ``und`` everywhere.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.filter("text is not null and lang is not null")
    count = rows.count()
    if count > max_documents:
        rows = rows.filter(F.pmod(F.xxhash64("id"), F.lit(count)) < max_documents)

    def gram_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}

        def table() -> pd.DataFrame:
            parts = []
            for language, weights in sums.items():
                used = np.flatnonzero(weights)
                parts.append(pd.DataFrame({"lang": language, "gram": used, "weight": weights[used]}))
            sums.clear()
            return pd.concat(parts)

        for batch in batches:
            for value, language in zip(batch["text"], batch["lang"]):
                if language not in sums:
                    if len(sums) >= 100:
                        yield table()
                    sums[language] = np.zeros(1 << GRAM_BITS)
                counts = sum(np.bincount(grams, minlength=1 << GRAM_BITS) for grams in gram_buckets(value))
                sums[language] += counts / np.sqrt(counts.sum())
        if sums:
            yield table()

    sums = (rows.select("text", "lang").mapInPandas(gram_sums, "lang string, gram int, weight double")
            .groupBy("lang", "gram").agg(F.sum("weight").alias("weight"))).toPandas()
    languages = sorted(sums["lang"].unique())
    rates = np.zeros((len(languages), 1 << GRAM_BITS))
    rates[np.searchsorted(languages, sums["lang"]), sums["gram"]] = sums["weight"]
    rates += 1e-6 * rates.sum(axis=1, keepdims=True) + 1e-12
    rates /= rates.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    sides = [np.maximum(codes * sign, 0) for sign in (1, -1)]
    means = [np.log(np.maximum((side / np.maximum(side.sum(axis=0), 1)).T @ rates, 1e-12)) for side in sides]
    return LanguageModel(languages, codes, (means[0] - means[1]).T.astype(np.float32))


def decode(margins: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Share of belief per language: softmax of minus the summed logistic loss to each codeword."""
    loss = np.logaddexp(0, -_GAIN * margins[:, None, :] * codes[None]).sum(axis=2)
    belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return belief / belief.sum(axis=1, keepdims=True)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``language`` (struct of lang, score, ambiguous) read from the whole text.

    ``lang`` is ``und`` with score 0 if the text is null or has no letter, or if the model knows
    no language. ``ambiguous`` says that the second-best language has over half the belief of the
    best. An input column named ``language`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        found = np.array([bool(known.languages) and value is not None and any(map(str.isalpha, value))
                          for value in texts], dtype=bool)
        out = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0, "ambiguous": True}, index=range(len(texts)))
        if found.any():
            margins = np.stack([bit_margins(value, known.weights) for value in texts[found]])
            belief = decode(margins, known.codes)
            best = belief.argmax(axis=1)
            top = np.sort(np.pad(belief, ((0, 0), (1, 0))), axis=1)
            out.loc[found, "lang"] = np.array(known.languages, dtype=object)[best]
            out.loc[found, "score"] = top[:, -1]
            out.loc[found, "ambiguous"] = top[:, -2] > 0.5 * top[:, -1]
        return out

    return docs.withColumn("language", identify(F.col(text)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the hold-out fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_language_model(docs.filter(~held_out()))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                    "language.score", "language.ambiguous"))
