"""Exact search against brute force, fingerprints round trip, and main text of made-up pages."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from loadlens.llm import fingerprints, metric_tree, pages


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "PAGE", 8)
    monkeypatch.setattr(metric_tree, "_SHARD_VECTORS", 150)
    rng = np.random.default_rng(9)
    vectors = [v.tolist() for v in rng.normal(size=(300, 6)).round(1)] + [[0.5] * 6] * 100
    rows = list(enumerate(vectors)) + [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (950, []), (None, vectors[0])]
    table = (spark.createDataFrame(rows, "vec_id long, v array<float>")
             .select("vec_id", metric_tree.whole_steps("v").alias("vector")))
    got = metric_tree.largest_products(table, table.filter("vec_id % 50 = 0")).collect()
    whole = {k: np.floor(256 * np.array(v, dtype=np.float32).astype(float)) for k, v in enumerate(vectors)} | {950: np.zeros(6)}
    want = []
    for query in (k for k in whole if k % 50 == 0):
        scores = sorted((-int(whole[k] @ whole[query]), k) for k in whole if k != query)[:5]
        want += [(query, rank, k, -score) for rank, (score, k) in enumerate(scores, 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert metric_tree.largest_products(table.limit(0), table).count() == 0


def test_queries_are_answered_batch_by_batch():
    pulled = []

    def batches():
        for shard, asks, ids in ((0, False, [1, 2]), (0, False, [3]), (0, True, [1, 2]), (0, True, [3]), (1, False, [4]), (1, True, [3])):
            pulled.append(ids)
            yield pd.DataFrame({"shard": shard, "asks": asks, "vec_id": ids, "vector": [[float(k)] * k for k in ids]})

    found = []
    for count, out in enumerate(metric_tree.search_shards(batches(), 1), 1):
        assert len(pulled) == count
        found += out.itertuples(index=False, name=None)
    assert found == [(1, 3, 3), (2, 3, 12), (3, 2, 12), (3, 4, 36)]


def test_fingerprints_tell_which_paragraphs_differ():
    base = [f"Paragraph {k} says something of its own." for k in range(300)]
    for one, two in ((base, base[:150]), (base, base[:299] + ["new"]), (base[:3], base), ([], base[:40]), (["x"] * 50, ["x"] * 9)):
        first, second = "\n".join(one), "\n".join(two)
        left, right = fingerprints.differing_paragraphs(*map(fingerprints.fingerprint_text, (first, second)))
        a, b = (set(fingerprints.paragraph_digests(text)) for text in (first, second))
        assert (set(left), set(right)) == (a - b, b - a)
    same = fingerprints.fingerprint_text("\n".join(base))
    assert fingerprints.likeness(same, same) == 1
    assert fingerprints.likeness(same, fingerprints.fingerprint_text("\n".join(base[:150]))) == pytest.approx(2 / 3)


def test_large_fingerprints_use_their_whole_table():
    digests = [fingerprints.xxhash.xxh64_intdigest(str(k)) for k in range(1000)]
    made = fingerprints.build(digests, 1 << 23)
    assert 2000 < np.count_nonzero(made.cells["count"][1 << 21:]) < 2500
    assert sorted(fingerprints.peel(made.cells)[0]) == sorted(digests)
    assert (fingerprints._resized(made, 2048) == fingerprints.build(digests, 2048).cells).all()


def test_versions_with_null_and_empty_texts(spark):
    rows = [(1, None, "", "a"), (2, "One line.", "One line.", None), (3, "z" * 100_000, "z", "y")]
    docs = spark.createDataFrame(rows, "near_new long, text string, edited string, other string")
    out = fingerprints.fingerprint_versions(docs, "text", {"edited": "new", "other": "other"}).collect()
    assert [r["near_new"] for r in out][:2] == [1.0, 1.0] and [r["near_other"] for r in out] == [0.0, 0.0, 0.0]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Fish &amp;\n chips</h1><p>An <b>old</b>er\tdish<br>indeed<p>Second &lt;one&gt;&nbsp;here<div class="ad">Buy</div>
<form><input>Mail</form><section id="comments"><p>First!</p></section><p>Last.</article><aside>More</aside>
<footer>&copy; us</footer></body></html>"""


def test_article_without_furniture():
    assert pages.main_text(PAGE) == "Fish & chips An older dish indeed Second <one> here Last."
    assert pages.main_text("plain text, no tags") == "plain text, no tags"
    assert pages.main_text("<p>cut &am") == "cut &am" and pages.main_text("") == ""


def test_site_wide_branches_are_removed(spark):
    page = "<body><div class='x'>Our shop since 1900</div><div class='y'>Story number {k} of the day</div></body>"
    rows = [(k, f"http://Example.com:80/{k}", page.format(k=k)) for k in range(12)]
    rows += [(50, "http://other.example/a", page.format(k=50)), (51, None, page.format(k=51)), (52, "http://x.example", None)]
    out = {r["page_id"]: r["text"] for r in pages.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(out[k] == f"Story number {k} of the day" for k in range(12))
    assert out[50] == "Our shop since 1900 Story number 50 of the day" and out[51].startswith("Our shop") and out[52] == ""
    assert pages.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_boxes_repeated_inside_articles_are_removed(spark):
    # Pages made up for this test.
    page = ("<body><div class='x'>Our shop</div><article><h1>Story {k}</h1><div class='body'><p>Day {k}.</p></div>"
            "<div class='hint'>Get our letter</div><p class='fine'>All prices in euros</p><p>End {k}.</p></article></body>")
    copied = "<body><p>Seen {k} times</p><main><div class='body'>The only story</div><div class='more'>goes on</div></main></body>"
    rows = [(k, f"http://a.example/{k}", page.format(k=k)) for k in range(12)]
    rows += [(100 + k, f"http://b.example/{k}", copied.format(k=k)) for k in range(12)]
    out = {r["page_id"]: r["text"] for r in pages.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(out[k] == f"Story {k} Day {k}. End {k}." for k in range(12))
    assert all(out[100 + k] == "The only story goes on" for k in range(12))


def test_names_taken_from_headings_keep_their_text(spark):
    # Pages made up for this test.
    page = ("<article><h2 id='search-results'>Search results</h2><p><i class='notice'>We</i> find {k}.</p><section id='related-work'>"
            "<h2 class='social'>Related work</h2><p>Others did {k}.</p></section><section id='comments'>\n<h2>Comments</h2>"
            "<p>Use {k}.</p></section><div class='notice'>Mind step {k}.</div><div class='share'>Tell a friend</div>"
            "<div class='post-comments'><h3>Said</h3>Me {k}</div></article>")
    kept = "Search results We find {k}. Related work Others did {k}. Comments Use {k}."
    assert pages.main_text(page) == kept
    rows = [(k, f"http://a.example/{k}", page.format(k=k)) for k in range(12)]
    out = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r["text"] for r in out) == sorted((kept + " Mind step {k}.").format(k=k) for k in range(12))


def test_importance_is_the_entropy_of_what_a_node_says(spark):
    # Pages made up for this test.
    says = ["a", "a", "b", "a", "c", "b"]
    rows = [("h", f"<div class='x'>{word}<ul>same</ul></div><p>{k}</p>") for k, word in enumerate(says)]
    tree = {r["node"]: r for r in pages.style_tree(spark.createDataFrame(rows, "host string, html string")).collect()}
    shares = [n / len(says) for n in Counter(says).values()]
    want = [0.0, -sum(share * math.log(share) for share in shares) / math.log(len(says))]
    assert sorted(r["importance"] for r in tree.values()) == pytest.approx(want, abs=1e-9)
    assert {r["pages"] for r in tree.values()} == {len(says)}


@pytest.mark.parametrize("element", ["<div>", "<li>", "<span>", "<p class='a'>", "<div class='menu'>"])
def test_deep_pages_need_little_memory(element):
    page = f"<article>{(element + 'x ') * 50_000}"
    tracemalloc.start()
    try:
        pages.node_contents(page)
        text = pages.main_text(page)
        assert tracemalloc.get_traced_memory()[1] < 100_000_000
    finally:
        tracemalloc.stop()
    assert text.count("x") == 50_000 or "menu" in element
