"""Vector operators against a full search, and language models against held-out texts, on small invented rows."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import centroids, hard_negatives, language_id

SCHEMA = "vec_id bigint, embedding array<float>, label int, cluster string, score string, cell int, rank int"


@pytest.fixture(scope="module")
def vectors():
    """Groups of vectors with ties, equal vectors, and rows that can't be used."""
    rnd = np.random.default_rng(7)
    middles = rnd.normal(size=(5, 6))
    rows = [(i, (middles[i % 5] + 0.4 * rnd.normal(size=6)).round(1).tolist(), i % 5 if i % 11 else 3) for i in range(400)]
    rows += [(400 + i, rows[i][1], rows[i][2]) for i in range(40)]
    odd = [(500, None, 1), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (502, [1.0, float("nan"), 0.0, 0.0, 0.0, 0.0], 1), (503, [float("inf")] * 6, 1), (None, [1.0] * 6, 1)]
    return rows, odd


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", "y", 1, 2) for i, v, label in rows], SCHEMA)


def scaled(rows, scale):
    return np.floor(scale * np.array([v for _, v, _ in rows], np.float32).astype(float)).astype(np.int64)


def test_clusters_equal_a_full_search(spark, vectors):
    rows, odd = vectors
    found = centroids.clusters(frame(spark, rows + odd + [(504, [1.0] * 5, 1), (505, [], 1)]), k=7, dimension=6, rounds=6).collect()
    whole = scaled(rows, 1024)
    points = whole[sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest())[:7]]
    for step in range(7):
        gaps = ((whole[:, None] - points[None]) ** 2).sum(axis=2)
        nearest = gaps.argmin(axis=1)
        if step < 6:
            points = np.array([whole[nearest == k].sum(axis=0) // max(1, (nearest == k).sum()) if (nearest == k).any() else points[k] for k in range(7)])
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in found} == {
        rows[i][0]: (k, gaps[i, k], points[k].tolist()) for i, k in enumerate(nearest.tolist())}


def test_bounds_never_change_an_assignment():
    """Random centroids that move far, little or not at all, some of them equal."""
    rnd = np.random.default_rng(2)
    for _ in range(150):
        k, whole = int(rnd.integers(1, 9)), rnd.integers(-20, 20, (60, 3)).astype(np.int32)
        state = np.zeros(60, centroids.STATE)
        state["upper"], points, moved = np.inf, rnd.integers(-20, 20, (k, 3)), None
        for _ in range(6):
            centroids.Centroids(points, moved).assign(whole, state)
            assert (state["first"] == ((whole[:, None] - points[None]) ** 2).sum(axis=2).argmin(axis=1)).all()
            new = points + rnd.integers(-3, 4, points.shape) * (rnd.random((k, 1)) < 0.5)
            moved, points = np.sqrt(((new - points) ** 2).sum(axis=1)) * (1 + centroids.SLACK), new


def test_few_equal_and_no_vectors(spark):
    same = frame(spark, [(1, [1.0, 2.0], 1)] * 3 + [(2, [1.0, 2.0], 1)])
    assert {(r.vec_id, r.distance) for r in centroids.clusters(same, dimension=2).collect()} == {(1, 0), (2, 0)}
    assert centroids.clusters(frame(spark, []), dimension=2).count() == 0
    assert hard_negatives.hard_negatives(frame(spark, []), F.lit(True)).count() == 0


def test_hard_negatives_equal_a_full_search(spark, vectors, monkeypatch):
    rows, odd = vectors
    monkeypatch.setattr(hard_negatives, "SMALL_PART", 50)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    docs = frame(spark, rows + odd + [(600, [1.0] * 6, None), rows[0], rows[5]])
    found = hard_negatives.hard_negatives(docs, F.col("vec_id") % 9 == 0, positives=3, negatives=4).collect()
    whole, expected = scaled(rows, 256), set()
    for a in range(0, len(rows), 9):
        scores = (whole @ whole[a]).tolist()
        order = sorted(range(len(rows)), key=lambda i: (-scores[i], rows[i][0]))
        if rows[a][0] % 9 == 0:
            for p in [i for i in order if i != a and rows[i][2] == rows[a][2]][:3]:
                usable = [i for i in order if rows[i][2] != rows[a][2] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
                expected |= {(rows[a][0], rows[p][0], n + 1, rows[i][0], scores[p], scores[i]) for n, i in enumerate(usable[:4])}
    anchors = {r[0] for r in rows if r[0] % 9 == 0 and r[0] < 400}
    assert {tuple(r) for r in found if r.anchor_id in anchors} == {e for e in expected if e[0] in anchors} and len(expected) > 100


@pytest.mark.parametrize("size", [3, 200, 40_000, 3_000_000, 90_000_000])
def test_packed_scores_are_exact(size):
    """From four candidates in a number down to products too large for a floating-point number."""
    rnd = np.random.default_rng(size)
    anchors, candidates = rnd.integers(-size, size + 1, (5, 12)), rnd.integers(-size, size + 1, (37, 12))
    scores = hard_negatives.PackedScores(candidates, np.sqrt((anchors.astype(float) ** 2).sum(axis=1).max()))
    assert (scores(anchors) == anchors @ candidates.T).all()


def test_letter_probabilities_add_up():
    """Summed over all words of up to eight letters, nearly the whole probability is spent, and never more than 1."""
    models = language_id.merged_models({"x": {"ab": 3, "abb": 2, "b": 4}, "y": {"bb": 2}})
    words = ["".join(w) for n in range(1, 9) for w in itertools.product("ab", repeat=n)]
    for total in np.exp2(-models.word_bits(words)).sum(axis=0):
        assert 0.6 < total <= 1


def test_languages_of_held_out_texts(spark):
    """Three invented languages that differ in the order of their letters only."""
    rnd = random.Random(3)
    syllables = {"ka": ["ta", "ro", "mi", "ne"], "ak": ["at", "or", "im", "en"], "kak": ["tat", "ror", "mim", "nen"]}

    def text(lang, words):
        return " ".join("".join(rnd.choices(syllables[lang], k=rnd.randint(1, 4))) for _ in range(words))

    rows = [(i, text(lang, 30), lang) for i, lang in enumerate(list(syllables) * 60)]
    learned = spark.createDataFrame(rows + [(900, None, "ka"), (901, "tata", None)], "doc_id int, text string, lang string")
    models = language_id.fit_languages(learned)
    fresh = [(i, text(lang, 1 + i % 20).upper(), lang) for i, lang in enumerate(list(syllables) * 40)]
    odd = [(900, None, None), (901, "", None), (902, "12 %", None), (903, "xq zzgh wvwv " * 9, None), (904, text("ka", 90_000), "ka")]
    found = {r.doc_id: r for r in language_id.languages_of(spark.createDataFrame(fresh + odd, learned.schema), models).collect()}
    assert np.mean([found[i].language == lang for i, _, lang in fresh]) > 0.95
    assert all(found[i].language == "und" and found[i].score == 0 for i in (900, 901, 902))
    assert found[903].rejected and not found[904].rejected and found[904].language == "ka"
    assert all(0 <= r.score <= 1 for r in found.values())


def test_nothing_learned_and_nothing_to_judge(spark):
    empty = spark.createDataFrame([], "doc_id int, text string, lang string")
    models = language_id.fit_languages(empty)
    assert language_id.languages_of(empty, models).count() == 0
    assert language_id.languages_of(spark.createDataFrame([(1, "word")], "doc_id int, text string"), models).first().language == "und"
