"""Exact groups against a plain dictionary of texts, for snapshots and batches of any size (texts are made up)."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from schedlens.llm import exact_dedup, toxicity

TEXTS = ([None, "", " \n", "a b", "ab", "a\tb ", "b a", "été", "é té", " ", "long " * 200_000, "long" * 200_000]
         + [f"text {i % 40}" for i in range(100)])


def brute(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    out = []
    for doc_id, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        best = min(groups[plain])[1]
        out.append((doc_id, best, len(groups[plain]), doc_id == best, hashlib.sha256(plain.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("in_snapshot", ["false", "doc_id = 3", "doc_id % 2 = 0", "true"])
def test_groups_do_not_depend_on_what_the_snapshot_holds(spark, monkeypatch, in_snapshot):
    monkeypatch.setattr(exact_dedup, "BUCKET_ROWS", 9)  # many filters, and several tasks for each
    rows = [*enumerate(TEXTS), (3, "a b"), (7, "another text with a repeated id")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, sha string, bucket int")
    assert sorted(map(tuple, exact_dedup.deduplicate(docs, F.expr(in_snapshot)).collect())) == brute(rows)


def test_training_texts_are_bounded(spark):
    texts = {1: "short", 2: "".join(chr(0x4E00 + i) for i in range(900)), 3: None, 4: "x" * 50}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    marks = spark.createDataFrame([(i, i % 2) for i in texts], "doc_id long, label int")
    toxic, ordinary = toxicity.sample(docs, marks, most_chars=50)
    assert toxic == ["short", ""] and ordinary[1] == "x" * 50
    assert len(ordinary[0]) == 50 and ordinary[0] in texts[2]
