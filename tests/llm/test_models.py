"""Trained operators: held-out accuracy on made-up rows, odd rows, and brute-force recall."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylake.llm import main_text, nearest, quality, toxicity
from paylake.llm.boosting import BoostedTrees, Isotonic

ODD = [(None, "plain words here"), (9001, None), (9002, ""), (9003, "word " * 30_000), (9003, "word " * 30_000)]


def _words(rng, count):
    return ["".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(count)]


def _corpus(spark, spoil, column):
    """Documents of which every third is spoilt, with labels that say so."""
    rng = random.Random(5)
    rows, labels = [], []
    for k in range(600):
        words = _words(rng, rng.randint(20, 120))
        bad = k % 3 == 0
        rows.append((k, " ".join(spoil(rng, words) if bad else words)))
        labels.append((k, int(bad)))
    docs = spark.createDataFrame(rows + ODD, "doc_id bigint, text string").withColumn("score", F.lit("clash"))
    return docs, spark.createDataFrame(labels + [(9001, None), (None, 1)], f"doc_id bigint, {column} int")


def test_quality_is_told_on_held_out_rows(spark):
    docs, labels = _corpus(spark, lambda rng, words: [w + "%%%" for w in words], "bad")
    labels = labels.select("doc_id", (1 - F.col("bad")).alias("quality"))
    rows = quality.quality_scores(docs, labels).collect()
    assert len(rows) == 605 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(held) > 60 and np.mean([r.predicted == (r.doc_id % 3 > 0) for r in held]) > 0.97
    unlabelled = quality.quality_scores(docs, labels.limit(0)).select("score").distinct().collect()
    assert [r.score for r in unlabelled] == [0.5]
    assert quality.quality_scores(docs.limit(0), labels).count() == 0


def test_damage_inside_words_lowers_quality(spark):
    # Deliberately corrupted text, made up for the test: marks in the middle of long words.
    docs, labels = _corpus(spark, lambda rng, words: [w * 3 if k % 2 else w * 2 + "%%%" + w * 2 for k, w in enumerate(words)], "bad")
    docs = docs.withColumn("text", F.when(F.col("text").contains("%%%"), F.col("text"))
                           .otherwise(F.regexp_replace("text", "([a-z]+)", "$1$1$1")))
    rows = quality.quality_scores(docs, labels.select("doc_id", (1 - F.col("bad")).alias("quality"))).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in held]) > 0.97


def test_quality_is_told_by_vocabulary_alone(spark):
    # Made up for the test: half of each text's words are shared, half come from a list of good or of poor ones.
    rng = random.Random(9)
    shared, *lists = ([w + end for w in _words(rng, 1500)] for end in ("a", "en", "or"))
    rows, labels = [], []
    for k in range(2400):
        good = rng.random() < 0.67
        rows.append((k, " ".join(rng.choice(lists[good] if rng.random() < 0.5 else shared) for _ in range(rng.randint(30, 120)))))
        labels.append((k, int(good)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    held = [r for r in quality.quality_scores(docs, spark.createDataFrame(labels, "doc_id bigint, quality int")).collect() if r.held_out]
    assert len(held) > 300 and np.mean([r.predicted == labels[r.doc_id][1] for r in held]) > 0.95


@pytest.mark.parametrize("every, words", [(15, ["one", "two"]), (500_000, ["one", "two", "three"])])
def test_common_words_are_counted_over_all_texts(spark, monkeypatch, every, words):
    monkeypatch.setattr(quality, "COMMON_EVERY", every)
    docs = spark.createDataFrame([("one two One",), (None,), ("",), ("two, one three",)], "text string")
    assert quality.common_words(docs).tolist() == sorted(quality.read_words(words)[0].tolist())


def test_words_are_read_like_one_by_one(monkeypatch):
    monkeypatch.setattr(quality, "CHUNK", 3)
    texts = ["", "Ab ab, a9b\n-- ÉTÉ", "  ", "été x\u00a0xx " + "long" * 5000, "del&&& in%%%fo"]
    hashes, text, forms = quality.read_words(texts, with_forms=True)
    words = [(k, w) for k, t in enumerate(texts) for w in t.split()]
    assert text.tolist() == [k for k, _ in words]
    letters = ["".join(c for c in w.lower() if c.isalpha()) for _, w in words]
    assert len(set(zip(letters, hashes.tolist()))) == len(set(letters)) == len(set(hashes.tolist()))
    alone = [quality.read_words([w], with_forms=True)[2][0] for _, w in words]
    again = [k > 0 and words[k][0] == words[k - 1][0] and letters[k] == letters[k - 1] for k in range(len(words))]
    assert forms.tolist() == [f + quality.FORMS // 2 * a for f, a in zip(alone, again)]


def test_training_is_as_long_for_few_rows_as_for_many():
    class Counted(quality.Network):
        calls = 0

        def _layers(self, x):
            self.calls += 1
            return super()._layers(x)

    x = np.random.default_rng(3).normal(size=(20_000, 4))
    y = (x[:, 0] > 0).astype(float)
    assert len({Counted(4).fit(x[:n], y[:n]).calls for n in (600, 4999, 5000, 20_000)}) == 1


def test_toxicity_learns_new_insults(spark):
    def spoil(rng, words):
        for _ in range(max(2, len(words) // 20)):
            words[rng.randrange(len(words))] = rng.choice(["idiot", "Zorgling", "zorglings!", "moron"])
        return words

    docs, labels = _corpus(spark, spoil, "toxic")
    sample = docs.join(labels, "doc_id").filter("toxic IS NOT NULL AND doc_id % 4 != 0").select("text", F.col("toxic").alias("target"))
    rows = toxicity.score_toxicity(docs, sample).collect()
    assert len(rows) == 605 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 4 == 0]
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 3 == 0) for r in held]) > 0.95
    assert toxicity.score_toxicity(docs.limit(0), sample.limit(0)).count() == 0


def test_disguised_insults_are_seen():
    lexicon = toxicity.Lexicon(toxicity.learn_lexicon([], 0, 0))
    assert [lexicon[w] for w in ("Stupid!", "st*pid", "1diot", "i.d.i.o.t", "you", "a1b2", "table")] == [2, 3, 3, 3, 4, 5, 0]


def test_trees_and_calibration():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2000, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.3)).astype(float)
    p = BoostedTrees().fit(x[:1500], y[:1500]).predict(x[1500:])
    assert ((p > 0.5) == y[1500:]).mean() > 0.95
    steps = Isotonic().fit(np.array([0.1, 0.2, 0.3, 0.4]), np.array([0, 1, 0, 1]))
    assert steps.predict(np.array([0.0, 0.2, 0.3, 0.9])).tolist() == [0, 0.5, 0.5, 1]


@pytest.fixture(scope="module")
def trees():
    return main_text.train()


def test_main_text_of_unseen_layouts(trees):
    layouts, right, total = main_text.Layouts(99), 0, 0
    for _ in range(150):
        page = main_text.Page(layouts.page())
        inside = [False]
        for parent, attributes in zip(page.parents[1:], page.attributes[1:]):
            given = {name for name, _ in attributes}
            inside.append("data-not" not in given and ("data-main" in given or inside[parent]))
        texts = page.texts()
        kept = main_text.decode(page.parents, trees.predict(main_text.node_features(page, texts)))
        right += sum(inside[node] == kept[node] for node, _ in texts)
        total += len(texts)
    assert right / total > 0.98


def test_main_text_of_a_page(spark, trees):
    article = "A first paragraph &amp; more,\n with a line break.<br>It goes on for a while, as paragraphs do."
    html = (f"<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>"
            f"<div class='ad'>Buy now.</div><article><h1>Title</h1><p><b>{article}<p>Second one, also of several words.</article>"
            f"<footer>&copy; nobody</footer>")
    expected = ("Title\n\nA first paragraph & more, with a line break. It goes on for a while, as paragraphs do."
                "\n\nSecond one, also of several words.")
    rows = [(1, "u", html, "x"), (1, "u", html, "x"), (2, None, None, "x"), (None, "u", "", "x"), (3, "u", "<p" * 5000, "x")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).collect()
    assert sorted(r.text for r in got) == ["", "", "", expected, expected]


@pytest.mark.parametrize("tag", ["noscript", "template", "button", "textarea", "iframe"])
def test_silent_elements_stay_silent(trees, tag):
    words = "Some sentences of an article, long enough to be one. They go on, as sentences do."
    html = f"<body><article><h1>Title</h1><p>{words}</p><div><{tag}><p>{words} Not shown.</p></{tag}></div><p>{words}</p></article></body>"
    assert main_text.main_texts([html], trees) == [f"Title\n\n{words}\n\n{words}"]


def test_elements_left_open_do_not_silence_the_page(trees):
    words = "Some sentences of an article, long enough to be one. They go on, as sentences do."
    html = f"<head><title>T</title><body><article><h1>Title</h1><div><button>Buy</div><p>{words}</p><p>{words}</p></article>"
    assert main_text.main_texts([html], trees) == [f"Title\n\n{words}\n\n{words}"]


def test_labels_of_a_path_enter_the_main_text_once():
    # A chain of nodes: the fourth seems to be main text again, but its parent surely is not.
    kept = main_text.decode([-1, 0, 1, 2], np.array([0.1, 0.9, 0.05, 0.6]))
    assert kept.tolist() == [False, True, False, False]


def test_neighbours_have_high_recall_and_exact_ties(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 32))
    points[1000:1900] = points[1000]  # a large group of copies
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(20_000, None), (20_020, [0.0] * 32), (20_040, [float("nan")] * 32), (20_060, [None] + [1.0] * 31), (None, points[0].tolist()),
           (20_080, [1.0, 2.0]), (40, points[40].tolist())]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest.nearest_vectors(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for query, got in found.items():
        scores = points @ points[query]
        best = [k for k in np.lexsort((np.arange(3000), -np.round(scores, 12))) if k != query][:20]
        hits += len(set(best) & {k for k, _ in got})
        assert len(got) == 20 and np.allclose([s for _, s in got], scores[[k for k, _ in got]], rtol=1e-12)
    assert hits / (20 * len(found)) >= 0.9
    assert [k for k, _ in found[1000]] == [k for k in range(1001, 1021)]
    assert nearest.nearest_vectors(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("dims, spread", [(64, 0), (64, 0.6), (64, 1.0), (128, 0), (384, 0), (384, 0.6)])
def test_recall_holds_for_all_lengths_and_dimensions(dims, spread):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4096, dims))
    points *= np.exp(spread * rng.normal(size=(4096, 1))) / np.linalg.norm(points, axis=1, keepdims=True)
    assert _recall(points) >= 0.95


def test_recall_holds_for_clusters_of_mixed_lengths():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(10, 96))[rng.integers(0, 10, 4096)] + 0.5 * rng.normal(size=(4096, 96))
    assert _recall(points * np.exp(0.6 * rng.normal(size=(4096, 1)))) >= 0.9


def _recall(points):
    index = nearest.PermutationIndex(np.arange(len(points)), points, 20)
    seen = nearest.places(points[:50], index.pivots, index.posted)
    hits = 0
    for k in range(50):
        scores = points @ points[k]
        scores[k] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(index.search(k, points[k], seen[k], 20)[0]))
    return hits / 1000
