"""Language identification and quality scoring, on made-up texts with known answers."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from loadlens.llm import language, quality

WORDS = {"en": "the and that with have this from they would there which their what about".split(),
         "fr": "les des une dans pour que avec sur mais nous vous cette être très".split(),
         "de": "der und die das nicht mit ein auf für werden sich über auch nach".split()}


def _text(rng, lang, count=30):
    return " ".join(rng.choice(WORDS[lang], count))


@pytest.fixture(scope="module")
def model(spark):
    rng = np.random.default_rng(1)
    rows = [(k, _text(rng, lang), lang) for k, lang in enumerate(list(WORDS) * 20)]
    rows += [(900, None, "en"), (901, "the", None), (902, "", "en")]
    return language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_codewords_are_far_apart():
    for count in (2, 3, 4, 6, 7, 40):
        codes = language.codewords(count)
        gaps = [(codes[a] != codes[b]).sum() for a in range(count) for b in range(a)]
        assert min(gaps) >= codes.shape[1] // 4 and min(gaps) > 0
        assert (np.abs(codes.sum(axis=0)) < count).all()  # every bit splits the languages


def test_held_out_texts_get_their_language(spark, model):
    rng = np.random.default_rng(2)
    rows = [(k, _text(rng, lang), lang) for k, lang in enumerate(list(WORDS) * 10)]
    out = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, truth string"), model)
    assert all(r["language"]["lang"] == r["truth"] and 0 <= r["language"]["score"] <= 1 for r in out.collect())


def test_margins_of_long_texts_come_piece_by_piece(monkeypatch):
    weights = np.random.default_rng(3).normal(size=(1 << language.GRAM_BITS, 3)).astype(np.float32)
    for text in ("", "a", "Ab", "one two three four five", "x" * 64):
        monkeypatch.setattr(language, "_PIECE", 1 << 17)
        whole = language.bit_margins(text, weights)
        for piece in (1, 2, 5, 64):
            monkeypatch.setattr(language, "_PIECE", piece)
            assert language.bit_margins(text, weights) == pytest.approx(whole)
    monkeypatch.undo()
    text = "the and " * 2_500_000
    tracemalloc.start()
    try:
        language.bit_margins(text, weights)
        assert tracemalloc.get_traced_memory()[1] < 200_000_000
    finally:
        tracemalloc.stop()


def test_nearest_codeword_wins():
    codes = language.codewords(5)
    for row, code in enumerate(codes):
        margins = code * 0.5
        margins[row] *= -0.2  # one weakly wrong bit is corrected
        loss = [sum(np.log1p(np.exp(-5.0 * margin * bit)) for margin, bit in zip(margins, other)) for other in codes]
        want = np.exp(-np.array(loss)) / np.exp(-np.array(loss)).sum()
        belief = language.decode(margins[None], codes)[0]
        assert belief == pytest.approx(want) and belief.argmax() == row


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (2, ""), (3, "12 + 3 _ !! ½ ² ① Ⅳ"), (4, "the and " * 50_000)]
    docs = spark.createDataFrame(rows, "language long, text string")  # a clashing name is replaced
    found = [tuple(r["language"]) for r in language.identify_languages(docs, model).collect()]
    assert [f[0] for f in found] == ["und", "und", "und", "en"] and [f[1] for f in found[:3]] == [0.0] * 3
    assert language.identify_languages(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    some = spark.createDataFrame([(1, "words here")], "doc_id long, text string")
    assert language.identify_languages(some, language.fit_language_model(none)).first()["language"]["lang"] == "und"
    assert quality.score_quality(some, quality.fit_quality_model(none)).first()["quality_score"] == 0.5


def test_all_documents_are_kept_without_labels(spark, tmp_path):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(5)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "cast(null as int) quality").write.parquet(f"{tmp_path}/labels.parquet")
    assert quality.keep_good_documents(spark, docs, str(tmp_path)).count() == 5


def test_style_decides_quality(spark):
    rng = np.random.default_rng(3)
    good = [_text(rng, lang).capitalize() + "." for lang in list(WORDS) * 20]
    bad = [text.replace(" ", "### ") if k % 2 else text.upper().replace(" ", "!! ") for k, text in enumerate(good)]
    rows = [(k, text, int(k < 60)) for k, text in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality_model(docs.filter("doc_id % 4 <> 0"))
    held = quality.score_quality(docs.filter("doc_id % 4 = 0"), model).collect()
    assert all((r["quality_score"] > 0.7) == (r["quality"] == 1) for r in held)
    odd = spark.createDataFrame([(1, None), (2, " \n"), (3, "x " * 100_000)], "doc_id long, text string")
    scores = [r["quality_score"] for r in quality.score_quality(odd, model).collect()]
    assert scores[0] == scores[1] == pytest.approx(model.prior) and 0 <= scores[2] <= 1


def test_vocabulary_decides_quality(spark):
    """Good and bad texts differ only in which made-up words they hold."""
    rng = np.random.default_rng(5)
    rows = []
    for k in range(800):
        topic = [f"{'good' if k % 2 else 'poor'}{chr(97 + int(v))}" for v in rng.integers(0, 26, 12)]
        shared = [f"word{chr(97 + int(v))}" for v in rng.integers(0, 26, 40)]
        rows.append((k, " ".join(rng.permutation(topic + shared)), k % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality_model(docs.filter("doc_id < 600"))
    held = quality.score_quality(docs.filter("doc_id >= 600"), model).collect()
    assert np.mean([(r["quality_score"] > 0.5) == (r["quality"] == 1) for r in held]) >= 0.9


def test_vote_weighs_the_nearest(monkeypatch):
    monkeypatch.setattr(quality, "_BLOCK", 7)  # several blocks
    rng = np.random.default_rng(6)
    known, asked = (quality._unit(rng.standard_normal((n, 5))) for n in (40, 20))
    model = quality.QualityModel([], 0.5, known, rng.integers(0, 2, 40).astype(float), 0.5)

    def expected(vector, others):
        near = sorted(((float(vector @ known[k]), model.labels[k]) for k in others), reverse=True)[:quality.NEIGHBOURS]
        weights = [max(cosine, 1e-6) ** 8 for cosine, _ in near]
        return sum(w * label for w, (_, label) in zip(weights, near)) / sum(weights)

    assert quality.vote(model, asked) == pytest.approx([expected(v, range(40)) for v in asked])
    assert quality.vote(model, known, among_themselves=True) == pytest.approx(
        [expected(v, set(range(40)) - {k}) for k, v in enumerate(known)])
