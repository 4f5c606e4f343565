"""Spelling variants against a comparison of all pairs, on made-up misspellings."""

import random
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pytest
from pyspark.sql import functions as F

from schedlens.llm import spelling_variants as spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(texts):
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    rows, forms = {}, {}
    for w, n in counts.items():
        around = sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v))
        if around and counts[around[0]] >= 10 * n:
            forms[w] = around[0]
        rows[w] = len(around)
    out = set()
    for w in counts:
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, forms.get(w), root, counts[w], rows[w], counts.get(forms.get(w))))
    return out


def made_up_texts():
    rng = random.Random(7)
    stems = ["aaaaaaa", "abababab", "façades", "receive", "Reception", "separate", "Étudiants", "occurrence"]
    texts = [None, "", "12 - 34", "short words only", "receive " * 30_000]
    for stem in stems:
        level, times = [stem], 2000
        while times >= 2:
            texts += [" ".join([w] * times) + "." for w in level]
            changed = []
            for w in level[:12]:
                for _ in range(4):
                    i, letter = rng.randrange(len(w)), rng.choice("aberé")
                    changed.append(rng.choice([w[:i] + letter + w[i:], w[:i] + w[i + 1:], w[:i] + letter + w[i + 1:]]))
            level, times = changed, times // rng.choice([4, 12])
    return texts + texts[5:9]


@pytest.mark.parametrize("block_words", [spelling.BLOCK_WORDS, 3])
def test_variants_match_all_pairs_for_any_block_size(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    rows = spelling.spelling_variants(docs).collect()
    assert len(rows) == len(set(rows))
    assert {tuple(r) for r in rows} == brute(texts)
    assert any(r.root != r.form and r.form for r in rows)


def test_an_empty_table_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_texts_reach_python_in_small_batches(spark):
    @F.pandas_udf("string")
    def checked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            assert texts.str.len().sum() < 8 << 20
            yield texts

    docs = spark.range(0, 9000, 1, 1).select(checked(F.repeat(F.lit("separate "), 250)).alias("text"))
    assert [tuple(r) for r in spelling.spelling_variants(docs).collect()] == [("separate", None, "separate", 2_250_000, 0, None)]
