"""The source audit against plain integer arithmetic over the same rows (texts are made up)."""

import re
from collections import Counter, defaultdict

import pytest

from schedlens.llm import source_divergence as audit


def brute(rows, min_docs=3, top=200):
    docs = [tuple(x or "" for x in row) for row in rows]
    found = defaultdict(list)
    for text, lang, source in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        found[lang].append((source, Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered))))
    out = set()
    for lang, texts in found.items():
        in_docs = Counter(w for _, words in texts for w in words)
        kept = [w for w, n in in_docs.items() if n >= min_docs]
        totals = defaultdict(Counter)
        for source, words in texts:
            for key in (("source", source), ("lang", "")):
                totals[key].update({w: words[w] for w in kept if words[w]} | {"": 0})
        share = {key: {w: 1 + 10**9 * (c[w] + 1) // (sum(c.values()) + len(kept)) for w in kept}
                 for key, c in totals.items()}
        q = share["lang", ""]
        sources = [s for kind, s in share if kind == "source"]
        for s in sources:
            p = share["source", s]
            gap = lambda a, b: (a - b) ** 2 // b
            pairs = [(sum(gap(p[w], share["source", o][w]) for w in kept), o) for o in sources if o != s]
            terms = [(gap(p[w], q[w]), w) for w in kept if totals["source", s][w] and p[w] > q[w]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                for rank, (value, item) in enumerate(items[:top] if part == "term" else items, 1):
                    out.add((lang, s, part, item, value, rank))
    return out


ROWS = (
    [("Red fox, red hen; the DOG's ear", "en", "a")] * 3
    + [("the fox and the hen", "en", "b"), ("the the the été Éte", "en", "b"), (None, "en", "quiet"), ("", "en", None)]
    + [("hen 42 fox_dog ÉTE", "en", "c"), ("été hen the", None, "a"), ("12 34 --", "zz", "a"), ("", "zz", "b")]
    + [("la maison \x1f rouge", "f r%", "a"), ("la maison", "f r%", "b"), ("la maison la", "f r%", "b"), ("la", "f r%", "b")]
    + [("word " * 40_000 + "the", "en", "long")])


@pytest.mark.parametrize("terms_per_shard", [audit.TERMS_PER_SHARD, 5])
def test_audit_is_exact_for_any_number_of_vocabulary_shards(spark, monkeypatch, terms_per_shard):
    monkeypatch.setattr(audit, "TERMS_PER_SHARD", terms_per_shard)
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "text string, lang string, source string, term string")
    got = {tuple(r) for r in audit.source_divergence(docs).collect()}
    assert got == brute(ROWS)


def test_terms_of_many_like_texts_are_merged_before_they_are_vectorized(spark, monkeypatch):
    fitted = []

    class Watched(audit.CountVectorizer):
        def fit(self, rows):
            fitted.append(rows.selectExpr("explode(terms)").count())
            return super().fit(rows)

    monkeypatch.setattr(audit, "CountVectorizer", Watched)
    rows = [("red fox red hen", "en", "a"), ("red hen", "en", "b")] * 300
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    got = {tuple(r) for r in audit.source_divergence(docs).collect()}
    assert got == brute(rows)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(fitted) <= 3 * 3 * tasks + 3  # three terms, at most three times a task, and the padding


def test_only_the_strongest_terms_are_listed(spark):
    rows = [(" ".join(f"w{chr(97 + i)}" for i in range(20)), "en", "a")] * 3 + [("other", "en", "b")] * 3
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    got = {tuple(r) for r in audit.source_divergence(docs, top=4).collect()}
    assert got == brute(rows, top=4)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert audit.source_divergence(docs).count() == 0
