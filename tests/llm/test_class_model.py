"""The class-based language model against direct counting, on a made-up language of two word classes."""

import collections
import itertools
import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from schedlens.llm import class_model as lm
from pyspark.sql import functions as F


def made_up_texts(n=400):
    """Nouns and verbs take turns, so a word says which class comes next but not which word."""
    rng = random.Random(5)
    nouns, verbs = [f"n{i}" for i in range(30)], [f"v{i}" for i in range(30)]
    texts = [" ".join(w for _ in range(rng.randint(1, 30)) for w in (rng.choice(nouns), rng.choice(verbs))) for _ in range(n)]
    return texts + [None, "", " \t\n", "N1\x0bV2  É", "seenonce v1", "n1 " * 50_000, texts[0], texts[0]]


@pytest.mark.parametrize("ranked", [lm.RANKED, 20])
def test_scores(spark, ranked):
    texts = made_up_texts()
    rows = [(i, t, i % 5 == 1, 1.0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean, score double, row string").repartition(3)
    got = {r.doc_id: r for r in lm.class_model_scores(docs, F.col("held"), classes=4, core=40, ranked=ranked).collect()}
    assert len(got) == len(texts)
    words = [(t or "").encode().lower().split() + [None] for t in texts]
    c = collections.Counter(w for i, ws in enumerate(words) if i % 5 != 1 for w in ws)
    total = sum(c.values())
    for i, ws in enumerate(words):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 1, len(ws), sum(w in c for w in ws), total)
        base = sum(math.log10((c[w] + 0.5) / (total + 0.5 * (len(c) + 1))) for w in ws)
        assert r.base_score == pytest.approx(base, abs=1e-6)
        assert r.score <= 1e-9 and r.perplexity == pytest.approx(10 ** (-r.score / len(ws)))
    held = [r for i, r in got.items() if r.held_out and i < 400]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > (0.2 if ranked > 100 else 0.0)  # knowing the class is worth log10(2) = 0.3 a word


def test_probabilities_of_different_texts_add_up_to_less_than_one(spark):
    train = ["a b", "a b a b", "b a", "c a b", "a c"]
    words = ["a", "b", "c", "unknown"]
    asked = [" ".join(p) for n in (0, 1) for p in itertools.product(words, repeat=n)]
    rows = [(t, False) for t in train] + [(t, True) for t in asked + [f"a {w}" for w in words]]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, held boolean")
    scores = {r.doc_id: r.score for r in lm.class_model_scores(docs, F.col("held"), classes=2).collect()}
    p = {rows[i][0]: 10 ** s for i, s in scores.items() if rows[i][1]}
    # Empty and one-word texts are only some of all texts.
    assert 0 < sum(p[t] for t in asked) < 1


def test_exchange_finds_the_classes_of_a_clear_table():
    parts = np.array([0, 1, 2] * 10)
    table = np.where((parts[:, None] + 1) % 3 == parts, 5.0, 0.0)
    of = lm.exchange(table[:, :], 3)
    assert len({(a, b) for a, b in zip(parts, of)}) == 3


def test_exchange_raises_the_likelihood_of_the_class_bigrams():
    table = np.random.default_rng(3).poisson(0.7, (40, 40)).astype(float)

    def likelihood(of):
        member = np.eye(5)[of]
        x = member.T @ table @ member
        return lm._x_log_x(x).sum() - lm._x_log_x(x.sum(0)).sum() - lm._x_log_x(x.sum(1)).sum()

    of = lm.exchange(table, 5, rounds=50)
    best = likelihood(of)
    assert best > likelihood(np.arange(40) % 5)
    for w, c in itertools.product(range(40), range(5)):  # no single word is better off elsewhere
        other = of.copy()
        other[w] = c
        assert likelihood(other) <= best + 1e-6


def test_without_training_texts_every_text_is_certain(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {(r.score, r.base_score, r.n_known) for r in lm.class_model_scores(docs, F.lit(True)).collect()} == {(0.0, 0.0, 0)}
    assert lm.class_model_scores(docs.limit(0), F.lit(True)).count() == 0


def test_scores_do_not_depend_on_how_much_a_task_holds(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(made_up_texts(60))], "doc_id long, text string")
    scores = lambda: {r.doc_id: (r.n_known, round(r.base_score, 6), round(r.score, 6))
                      for r in lm.class_model_scores(docs, F.col("doc_id") % 5 == 1, classes=4, core=40, ranked=50).collect()}
    whole = scores()
    for name, most in (("PART", 16), ("COUNTED_WORDS", 3), ("BATCH_BYTES", 100)):
        monkeypatch.setattr(lm, name, most)
    assert scores() == whole


def test_words_with_many_neighbours_need_little_memory():
    words, sides, classes = 5000, 128, 64
    rng = np.random.default_rng(1)
    side, n = np.tile(np.arange(sides), words), rng.integers(1, 9, words * sides)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(words + 1, dtype=np.int32) * sides),
                                     pa.StructArray.from_arrays([pa.array(side), pa.array(n)], ["side", "n"]))
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(words)), lists], ["w", "s"])
    weight = rng.normal(size=(sides, classes))
    tracemalloc.start()
    got = np.concatenate([b.column("cls").to_numpy() for b in lm.likeliest_classes([batch], weight)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (got == np.argmax(n.reshape(words, sides) @ weight, 1)).all()
    assert peak < 50e6  # a row of weights for each neighbour would take 330 MB at once
