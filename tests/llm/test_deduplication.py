"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from loadlens.llm import repeats, simhash
from loadlens.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _components(items, linked):
    group = {a: a for a in items}
    for _ in items:
        for a in items:
            group[a] = min(group[b] for b in items if a == b or linked(a, b))
    return group


def test_bk_tree_finds_all_values_within_the_radius():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([base, base ^ np.uint64(1), base ^ np.uint64(6), [0, 7]]).astype(np.uint64))
    for radius in (0, 2, 5):
        found = set(zip(*(part.tolist() for part in simhash.BKTree(values).within(values, radius))))
        want = {(a, b) for a in range(len(values)) for b in range(len(values))
                if bin(int(values[a]) ^ int(values[b])).count("1") <= radius}
        assert found == want


def test_groups_match_brute_force_with_pages(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PAGE", 8)  # several pages per shard
    rng = np.random.default_rng(5)
    values = {int(v) for v in rng.integers(0, 1 << 62, 20)}
    values |= {v ^ (1 << int(bit)) ^ (1 << int(other)) for v in list(values) for bit, other in rng.integers(0, 62, (4, 2))}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "simhash long"))
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    want = _components(sorted(values), lambda a, b: bin(a ^ b).count("1") <= 2)
    assert {v: roots.get(v, v) for v in values} == want


def test_fingerprints_of_odd_texts(spark):
    rows = [(3, "Some Words here"), (1, "some words\there"), (7, "some words"), (2, None), (9, " \n"), (5, "some words here"),
            (5, "some words here"), (None, "other text altogether")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("simhash", F.lit("clash"))
    out = simhash.near_duplicates(docs).collect()
    assert len(out) == len(rows)
    group = {r["doc_id"]: r["component_id"] for r in out}
    assert group[3] == group[1] == group[5] == 1 and group[9] == group[2] == 2 and group[None] is None
    assert {r["simhash"] for r in out if r["doc_id"] in (2, 9)} == {0}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    native = docs.filter("doc_id = 7").select(F.xxhash64("text")).first()[0]  # one shingle is its own majority
    assert next(r["simhash"] for r in out if r["doc_id"] == 7) == native


def _without_repeats(texts):
    seen, out = set(), {}
    for doc, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        out[doc] = [word for k, word in enumerate(words) if k not in gone], len(gone)
    return out


def test_repeats_match_brute_force(spark):
    rng = np.random.default_rng(6)
    fresh = lambda n: [f"w{k}" for k in rng.integers(0, 500, n)]
    shared, long_one = fresh(20), fresh(75)
    texts = {1: fresh(7) + shared + fresh(30), 2: shared[:19] + fresh(9), 3: fresh(13) + shared, 4: long_one + fresh(5),
             5: fresh(3) + long_one[4:60] + fresh(8) + long_one[30:], 6: ["same"] * 90, 7: fresh(19), 8: long_one,
             20: fresh(40) + long_one}
    texts = {doc: "\n".join(words) for doc, words in texts.items()} | {9: None, 10: "", 11: "é x " * 15}
    texts |= {100 + k: " ".join(long_one[k:k + 40]) for k in range(30)}
    docs = spark.createDataFrame([(text, doc, 0) for doc, text in texts.items()], "text string, doc_id long, n_removed int")
    got = {r["doc_id"]: (WORD.findall(r["text"] or ""), r["n_removed"]) for r in repeats.remove_repeats(docs).collect()}
    assert got == _without_repeats(texts)


def test_texts_without_repeats_stay_untouched(spark):
    rows = [(1, "a  b\n\nc "), (2, None), (None, " ".join(map(str, range(40)))), (4, "y " * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in repeats.remove_repeats(docs).collect()} == dict(rows)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_their_own_documents(spark):
    """Short, middling and long texts under one id; only what occurs elsewhere goes."""
    fresh = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    passage, alone = fresh("p", 30), fresh("alone", 400)
    rows = [(1, passage), (5, "too short"), (5, fresh("x", 25)), (5, alone), (5, f"{fresh('y', 300)} {passage}"),
            (7, fresh("z", 50)), (7, fresh("z", 50)), (7, fresh("z", 50)), (None, f"null {passage} end"), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, len(r["text"].split()), r["n_removed"]) for r in repeats.remove_repeats(docs).collect())
    assert got == [(0, 0, 30), (0, 2, 30), (1, 30, 0), (5, 2, 0), (5, 25, 0), (5, 300, 30), (5, 400, 0),
                   (7, 0, 50), (7, 0, 50), (7, 50, 0)]


def test_ids_that_are_text(spark):
    rows = [("b", "w " * 30), ("a", "w " * 20)]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    assert {r["doc_id"]: r["n_removed"] for r in repeats.remove_repeats(docs).collect()} == {"a": 0, "b": 30}


def test_one_of_each_group_stays_when_ids_repeat(spark):
    one, other = "one two three four five", "nobody else has this text"
    rows = [(1, one, 0), (2, one, 0), (2, other, 0), (3, "equal rows of one id", 0), (3, "equal rows of one id", 0), (None, one, 0),
            (None, "without an id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key int")
    kept = simhash.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [
        (0, "without an id"), (1, one), (2, other), (3, "equal rows of one id")]
