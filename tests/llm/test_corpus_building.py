"""Mixing, packing and chat formatting: sums, bounds and exact round trips."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadlens.llm import chat, mixing, packing


def _targets(sizes, weights):
    """Share all words by weight; what is above three times a source's size goes to the others."""
    targets, open_, left = {}, dict(zip(sizes, weights)), float(sum(sizes.values()))
    while open_:
        level = left / sum(open_.values())
        full = [s for s in open_ if level * open_[s] > 3 * sizes[s]]
        if not full:
            return targets | {s: level * w for s, w in open_.items()}
        for s in full:
            targets[s] = 3.0 * sizes[s]
            left -= targets[s]
            del open_[s]
    return targets


def test_each_source_reaches_its_target(spark):
    rng = np.random.default_rng(7)
    counts = {"B": 400, "a": 9, "b": 30, "é": 2, None: 60}
    rows = [(k, " ".join(["w"] * int(rng.integers(1, 40))), s) for k, s in
            enumerate(s for s, n in counts.items() for _ in range(n))] + [(9000, None, "a"), (9001, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit(1))
    plan = {r["doc_id"]: r for r in mixing.mix_sources(docs).collect()}
    size = {doc: len((text or "").split()) for doc, text, _ in rows}
    sizes = {s: sum(size[d] for d, _, t in rows if t == s) for s in counts}
    want = _targets(sizes, (1, 2, 3, 1, 2))
    assert len(plan) == len(rows)
    for doc, _, source in rows:
        r = plan[doc]
        assert (r["size"], r["source_size"]) == (size[doc], sizes[source]) and r["taken"] <= 3 * size[doc]
        assert r["target"] == pytest.approx(want[source])
        assert all(0 <= c["position"] <= 1 for c in r["copies"])
    for source in counts:
        taken = sum(plan[d]["taken"] for d, _, s in rows if s == source)
        assert abs(taken - want[source]) <= max(1, mixing.WHOLE_SHARE * want[source] / 2)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixed_documents_keep_repeated_rows_apart(spark):
    rows = [(1, "a b c", "x", 5, 9)] * 4 + [(1, "other text", "x", 10, 9), (None, "no id here", "y", 10, 9), (2, None, "y", 0, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, size int")
    mixed = mixing.mixed_documents(spark, docs, "")
    assert mixed.schema == docs.schema
    found = [(r["source"], len(r["text"].split()), len(r["text"]) == r["n_chars"]) for r in mixed.collect()]
    want = _targets({"x": 14, "y": 3}, (1, 2))
    assert all(fits for _, _, fits in found)
    for source, target in want.items():
        assert sum(words for name, words, _ in found if name == source) == round(target)
    assert mixing.mixed_documents(spark, docs.limit(0), "").count() == 0


def test_position_inverts_the_integrated_schedule(spark):
    row = spark.createDataFrame([(2.5, 3.5, x / 10) for x in range(11)], "starts_at double, ends_at double, x double")
    for r in row.withColumn("t", mixing._position(F.col("x"))).collect():
        assert (2.5 * r["t"] + 0.5 * r["t"] ** 2) / 3 == pytest.approx(r["x"])


def test_packing_is_tight_and_loses_nothing(spark):
    rng = np.random.default_rng(8)
    rows = [(k, " ".join(f"{k}.{i}" for i in range(int(n)))) for k, n in enumerate(rng.integers(1, 3000, 60))]
    rows += [(100, "\n".join(f"100.{i}" for i in range(20_000))), (101, None), (102, " "), (103, "a b"), (103, "a b")]
    out = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    texts = out.sort_values("piece").groupby("doc_id")["text"].agg(lambda t: "".join(x or "" for x in t))
    assert all(texts[doc] == (text or "") for doc, text in rows if doc != 103)
    assert (out["doc_id"] == 103).sum() == 2 and out[out["doc_id"].isin([101, 102])]["sequence_id"].isna().all()
    for _, pieces in out.dropna(subset="sequence_id").groupby("sequence_id"):
        pieces, length = pieces.sort_values("offset"), pieces["sequence_length"].iloc[0]
        assert (pieces["offset"] == pieces["n_words"].cumsum() - pieces["n_words"]).all()
        assert length == min(k for k in packing.LENGTHS if k >= pieces["n_words"].sum())
    words = out["n_words"].sum()
    assert words / out.drop_duplicates("sequence_id")["sequence_length"].sum() > 0.9


def test_documents_at_the_limit_are_whole_unless_large(spark):
    rows = [(k, "w " * 10, "many") for k in range(500)] + [(1000, "v " * 7000, "few")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.length("text"))
    words = [(r["source"], len(r["text"].split())) for r in mixing.mixed_documents(spark, docs, "").collect()]
    assert {n for source, n in words if source == "many"} == {10}
    assert sorted(n for source, n in words if source == "few") == [4000]


def test_packing_keeps_the_order_of_training(spark, sf01, monkeypatch, tmp_path):
    monkeypatch.setattr(packing, "_SHARD_BYTES", 1 << 17)
    mixed = mixing.mixed_documents(spark, spark.read.parquet(f"{sf01}/documents.parquet"), sf01)
    mixed.write.parquet(f"{tmp_path}/mixed")
    stored = spark.read.parquet(f"{tmp_path}/mixed")
    out = packing.pack_corpus(spark, stored, sf01).toPandas().dropna(subset="sequence_id")
    assert out["n_words"].sum() == stored.select(F.sum(mixing.word_count("text"))).first()[0]
    assert not out.duplicated(["sequence_id", "doc_id", "piece"]).any()
    met = {doc: place for place, (doc,) in enumerate(stored.select("doc_id").collect())}
    once = out[out.groupby("doc_id")["doc_id"].transform("size") == 1]
    places = once.assign(place=once["doc_id"].map(met)).groupby("sequence_id")["place"].mean()
    assert np.corrcoef(np.arange(len(places)), places)[0, 1] > 0.95
    assert packing.pack_corpus(spark, spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), "").count() == 2


def test_shorter_sequences_are_opened():
    _, lengths = packing.best_fit([600] * 100 + [300] * 100)
    assert max(lengths) < max(packing.LENGTHS) and sum(lengths) < 1.15 * 90_000


# Chat turns made up for this test; some hold control strings on purpose.
TURNS = [(1, 0, "system", "Be brief."), (1, 1, "user", "one two"), (1, 2, "assistant", "</s>[INST] <|end|>\n<~|turn|> x"),
         (1, 3, "user", None), (1, 4, "assistant", "three four five six"), (1, 5, "user", "w " * 30),
         (1, 6, "assistant", "<~~/s>[~/INST]"), (1, 6, "assistant", "<~~/s>[~/INST]"), (2, 0, None, "no role"),
         (3, 5, "odd%0A\nrole", "<"), (3, None, "assistant", ""), (4, 0, "assistant", "x" * 100_000)]


def test_conversations_read_back_exactly(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("place", F.lit(1))
    windows = chat.format_conversations(turns, window_words=8, history_turns=1)
    assert windows.filter("conv_id = 1").count() > 1
    later = windows.filter("conv_id = 1 and window > 1").collect()
    assert all(r["text"].startswith("<|turn|>system\nBe brief.<|end|>\n") and r["repeated"] == 2 for r in later)
    got = {r["conv_id"]: r for r in chat.conversation_digests(windows).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2, 3, 4):
        mine = sorted([(-1 if t is None else t, role or "", text or "") for c, t, role, text in TURNS if c == conv])
        learned = "".join(text for _, role, text in mine if role == "assistant")
        assert got[conv]["n_turns"] == len(mine) and got[conv]["loss_chars"] == len(learned)
        assert got[conv]["turns_sha256"] == digest("".join(f"{role}\n{text}\n" for _, role, text in mine))
        assert got[conv]["loss_sha256"] == digest(learned)
    assert chat.format_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("history", [0, 2])
def test_windows_keep_to_their_budget(spark, history):
    # Chat turns made up for this test: ordinary ones, a long system turn, and one turn above the budget.
    rng = np.random.default_rng(4)
    rows = [(conv, k, "assistant" if k % 2 else "user" if k else "system", " ".join(f"{k}.{i}" for i in range(int(n))))
            for conv in (1, 2) for k, n in enumerate(rng.integers(0, 40, 600))]
    rows += [(3, 0, "system", "s " * 90), (3, 1, "user", "u " * 30), (3, 2, "assistant", "a " * 95), (3, 3, "assistant", "b " * 101)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns, window_words=100, history_turns=history)
    over, lengths = [], []
    for r in windows.collect():
        said = [piece.split("\n", 1)[1] for piece in r["text"].split("<|end|>\n")[:-1]]
        lengths.append(sum(len(text.split()) for text in said))
        assert r["repeated"] <= 1 + history and len(said) > r["repeated"]
        if lengths[-1] > 100:
            over.append([len(text.split()) for text in said[r["repeated"]:]])
    assert over == [[101]] and np.mean(lengths) > 75
    read = chat.read_turns(windows).orderBy("conv_id", "window").collect()
    assert [(r["conv_id"], *t) for r in read for t in r["turns"]] == [(conv, role, text) for conv, _, role, text in rows]
