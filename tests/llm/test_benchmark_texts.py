"""Benchmark passages in documents, and sampling towards a benchmark's wording, against brute force."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from loadlens.llm import contamination, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def _hits(texts, items, width):
    """(words, covered places, item ids) per document, by looking every window up."""
    windows = {}
    for item, text in items:
        words = _words(text)
        for start in range(max(1, len(words) - width + 1) if words else 0):
            windows.setdefault(tuple(words[start:start + width]), set()).add(item)
    out = {}
    for doc, text in texts.items():
        words, covered, found = _words(text), set(), set()
        for start in range(len(words)):
            for size in range(1, width + 1):
                if owners := windows.get(tuple(words[start:start + size])) if start + size <= len(words) else None:
                    covered.update(range(start, start + size))
                    found |= owners
        out[doc] = len(words), sorted(covered), sorted(str(item) for item in found - {None})
    return out


@pytest.mark.parametrize("seed", range(4))
def test_index_finds_every_phrase(seed):
    rng = np.random.default_rng(seed)
    codes = np.append(rng.integers(0, 4, 500), 0)
    codes[100:200] = codes[200:300]  # a long repeat takes several rounds to sort
    index = contamination.FMIndex(codes, 3)
    phrases = np.array([[0] * (4 - size) + rng.integers(1, 4, size).tolist() for size in (1, 2, 3, 4) for _ in range(9)])
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        wanted = phrase[phrase > 0]
        found = index.locate(np.arange(low, high))
        assert sorted(found.tolist()) == [at for at in range(len(codes)) if (codes[at:at + len(wanted)].tolist() == wanted.tolist())]


def _case():
    rng = np.random.default_rng(3)
    fresh = lambda n: [f"W{k}" for k in rng.integers(0, 30, n)]
    passage = fresh(25)
    items = [(10, " ".join(passage)), (9, "-".join(passage[5:20])), (2, "Über  W1"), (None, " ".join(fresh(12))), (3, None),
             (4, "..."), (7, "w1 w1"), (7, "w2 w2 w2")]
    texts = {k: " ".join(fresh(60)) for k in range(40)}
    texts |= {100: " ".join(fresh(9) + passage[3:18] + ["!", "new"] + passage), 101: "über w1", 102: None, 103: "", 104: "W1",
              105: "x, " * 3000 + ",".join(passage) + " end", 106: items[3][1].upper()}
    return texts, items


@pytest.mark.parametrize("limits", [(1 << 22, 1 << 20), (60, 100)])
def test_passages_match_brute_force(spark, monkeypatch, limits):
    """Also with several passes over the texts and several shards per text."""
    monkeypatch.setattr(contamination, "BLOCK_CHARS", limits[0])
    monkeypatch.setattr(contamination, "SHARD_WORDS", limits[1])
    texts, items = _case()
    docs = spark.createDataFrame([*texts.items(), (0, texts[0])], "doc_id long, text string")
    out = contamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), width=6).collect()
    want = _hits(texts, items, 6)
    assert len(out) == len(texts) + 1
    for row in out:
        covered = [at for start, end in row["overlap"]["spans"] for at in range(start, end)]
        assert (row["overlap"]["n_words"], covered, row["overlap"]["items"]) == want[row["doc_id"]]


def test_cut_passages_leave_the_rest(spark):
    rows = [(1, "Keep this: one two\nTHREE four. And that"), (2, "one two three"), (3, None), (4, "one two three four")]
    docs = spark.createDataFrame(rows, "overlap long, text string")
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    got = [r["text"] for r in contamination.cut_passages(docs, items, width=4).collect()]
    assert got == ["Keep this: And that", "one two three", None, ""]
    assert [r["text"] for r in contamination.cut_passages(docs, items.limit(0)).collect()] == [text for _, text in rows]
    assert contamination.cut_passages(docs.limit(0), items).count() == 0


@pytest.mark.parametrize("step", [1 << 19, 3])
def test_ngrams_stay_within_their_document(monkeypatch, step):
    monkeypatch.setattr(resampling, "_STEP_WORDS", step)
    texts = ["One two, three", None, "", "four", "É é five six seven one two", "..."]
    got = Counter((n, int(doc), int(bucket)) for n, docs, buckets in resampling.hashed_ngrams(texts, 3, 997)
                  for doc, bucket in zip(docs, buckets))
    want = Counter()
    for doc, text in enumerate(texts):
        words = _words(text)
        want.update((n, doc, crc32(" ".join(words[k:k + n]).encode()) % 997)
                    for n in (1, 2, 3) for k in range(len(words) - n + 1))
    assert got == want


def test_resampling_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    texts = {k: " ".join(f"w{int(v)}" for v in rng.zipf(1.5, k % 30) % 50) for k in range(200)} | {900: None, 901: "..."}
    target = [" ".join(f"w{v}" for v in range(12)), None]
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    aims = spark.createDataFrame([(text,) for text in target], "text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in resampling.resample(docs, aims, share=0.3, least_words=5, buckets=50).collect()}
    buckets = {doc: [crc32(word.encode()) % 50 for word in _words(text)] for doc, text in texts.items()}
    ours, theirs = Counter(sum(buckets.values(), [])), Counter(crc32(w.encode()) % 50 for t in target for w in _words(t))
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * (ours.total() + 50) / ((ours[b] + 1) * (theirs.total() + 50))))
            for b in range(50)]
    want = {}
    for doc, found in buckets.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        noise = (int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        want[doc] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise)))
    order = sorted((doc for doc in want if want[doc][0] >= 5), key=lambda doc: (-want[doc][2], doc))
    ranks = {doc: k + 1 for k, doc in enumerate(order[:len(order) * 3 // 10])}
    assert got == {doc: (*values, ranks.get(doc)) for doc, values in want.items()}


def test_resampling_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (2, None)], "doc_id long, text string")
    rows = resampling.resample(docs, docs.limit(0), share=1.0, least_words=1).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0, 1, 2, 3]
    assert resampling.resample(docs.limit(0), docs).count() == 0
