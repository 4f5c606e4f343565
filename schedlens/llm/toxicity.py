"""Toxic text by compression distance.

One zstandard dictionary is built from ordinary labelled texts, the other also from the
passages that mark toxic ones.  Overlapping windows of a few words that compress to fewer
bytes with the second share strings with toxic text, in any script and whatever the words
mean alone.  How many bytes a document's windows save is turned into a probability by a
logistic curve, fitted on labelled documents that the dictionaries did not see.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm.common import documents, fold, labels, require

#: Both dictionaries and every window end with this: a long match that costs the same either way.
#: Without it a short window would be stored uncompressed, and matches near its end not sought.
TAIL = b"\x01\x02\x03\x04\x05\x06\x07\x0e\x0f\x10\x11\x12\x13\x14\x15\x16\x17\x18\x19\x1a" * 2
#: Level of compression; lower ones find matches by chance.
LEVEL = 6
#: Savings in bytes from which on a window counts; the curve weighs each level.
LEVELS = (2, 3, 4, 5, 6, 8)
#: Words in a window; the next window starts one word later.
WORDS = 3
#: Bytes after which a word is cut, so that text without spaces has windows of a few words too.
LONGEST_WORD = 12
#: Bytes of the shortest match.
MATCH = 5
#: Bytes of the strings that toxic passages are found by; the longer ones tell phrases of ordinary words.
GRAMS = (6, 12, 18)
#: Log-likelihood ratio from which on a string is typical of toxic texts.
TYPICAL = 20.0


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of the two dictionaries and the logistic curve over a document's savings."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _plain(text: str | None) -> bytes:
    """Lower case, with one space between words and at both ends."""
    return f" {' '.join((text or '').lower().split())} ".encode("utf-8", "replace")


def _grams(raw: bytes, n: int) -> np.ndarray:
    """Every string of ``n`` bytes as a number, a hash for more than 8."""
    b = np.frombuffer(raw, np.uint8).astype(np.uint64)
    grams = np.zeros(max(0, len(b) - n + 1), np.uint64)
    for i in range(n if len(grams) else 0):
        grams = (grams << np.uint64(8) if n <= 8 else grams * np.uint64(0x100000001B3)) + b[i:i + len(grams)]
    return grams


def _slots(grams: np.ndarray, bits: int = 18) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


class _Distance:
    """Bytes that the toxic dictionary saves on the windows of a text."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.by = []
        for content in (ordinary, toxic):
            content += b"\n" + TAIL  # no window has a line end, so none matches across it
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            how = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, dict_size=len(content), source_size=100, min_match=MATCH,
                write_content_size=False, write_dict_id=False)
            held.precompute_compress(compression_params=how)
            self.by.append(zstandard.ZstdCompressor(dict_data=held, compression_params=how).compress)
        only = np.setdiff1d(_grams(toxic, MATCH), _grams(ordinary, MATCH))
        self.held = np.zeros(1 << 18, bool)
        self.held[_slots(only)] = True

    def savings(self, text: str | None) -> list[float]:
        """How many windows of a text save at least each of ``LEVELS``, and the number of windows."""
        raw = _plain(text)
        spaces = np.flatnonzero(np.frombuffer(raw, np.uint8) == 32)
        parts = -(-np.diff(spaces) // LONGEST_WORD)
        first = np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(spaces[:-1], parts) + LONGEST_WORD * (np.arange(len(first)) - first)
        windows = max(1, len(starts) - WORDS + 1)
        ends = np.r_[starts, np.full(WORDS, len(raw) - 1)][WORDS:WORDS + windows] + 1
        # A window without any string that only the toxic dictionary holds cannot save bytes.
        shared = np.r_[0, np.cumsum(self.held[_slots(_grams(raw, MATCH))])]
        last = len(shared) - 1
        some = shared[np.clip(ends - MATCH + 1, 0, last)] > shared[np.minimum(starts[:windows], last)]
        saved = []
        for i in np.flatnonzero(some):
            window = raw[starts[i]:ends[i]] + TAIL
            saved.append(len(self.by[0](window)) - len(self.by[1](window)))
        return [*(float(sum(x >= level for x in saved)) for level in LEVELS), float(windows)]


def _features(s: Sequence[Sequence[float]]) -> np.ndarray:
    s = np.asarray(s, float).reshape(-1, len(LEVELS) + 1)
    share = s[:, :-1] / np.sqrt(np.maximum(s[:, -1:], 1))
    return np.column_stack([np.ones(len(s)), np.log1p(s[:, :-1]), share, np.log1p(s[:, -1])])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 50) -> np.ndarray:
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[0, 0] = 1e-6
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))  # both classes count alike
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty,
                             x.T @ (weight * (y - p)) - penalty @ w)
    return w


def _repeated(texts: Sequence[bytes], size: int, least: int = 3) -> np.ndarray:
    """Strings of ``size`` bytes, sorted, with all that at least ``least`` texts hold.

    Texts are counted by a hash first, so that memory does not hold every string of every text.
    """
    held = np.zeros(1 << 22, np.int32)
    for t in texts:
        held[np.unique(_slots(_grams(t, size), 22))] += 1
    found = [np.zeros(0, np.uint64)]
    for t in texts:
        grams = np.unique(_grams(t, size))
        found.append(grams[held[_slots(grams, 22)] >= least])
    return np.unique(np.concatenate(found))


def _counts(texts: Sequence[bytes], grams: np.ndarray, size: int, most: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """How many texts hold each of the sorted ``grams``, and how often, ``most`` times a text at most."""
    held, often = np.zeros(len(grams)), np.zeros(len(grams))
    for t in texts if len(grams) else ():
        found, n = np.unique(_grams(t, size), return_counts=True)
        at = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
        same = grams[at] == found
        held[at[same]] += 1
        often[at[same]] += np.minimum(n[same], most)
    return held, often


def _grown(text: bytes, gram: bytes, longest: int = 48) -> bytes:
    """``gram`` with the bytes that mostly stand around it in ``text``."""
    places, at = [], text.find(gram)
    while at >= 0 and len(places) < 2_000:
        places.append(at)
        at = text.find(gram, at + 1)
    start, end = 0, len(gram)
    for step in (1, -1):
        while end - start < longest:
            edge = end if step == 1 else start - 1
            byte, n = Counter(text[p + edge:p + edge + 1] for p in places).most_common(1)[0]
            if n < 0.7 * len(places) or byte in (b"\n", b""):
                break
            places = [p for p in places if text[p + edge:p + edge + 1] == byte]
            start, end = (start, end + 1) if step == 1 else (start - 1, end)
    return text[places[0] + start:places[0] + end]


def toxic_passages(toxic: Sequence[bytes], ordinary: Sequence[bytes], most_bytes: int = 4_000) -> list[bytes]:
    """Passages, most typical first, that come up in far more toxic than ordinary texts, and far more often."""
    typical = []
    for size in GRAMS:
        grams = _repeated(toxic, size)
        here, there = _counts(toxic, grams, size), _counts(ordinary, grams, size)
        weight = np.full(len(grams), np.inf)
        for n, usual in zip(here, there, strict=True):
            expected = (usual + 0.5) * len(toxic) / len(ordinary)
            ratio = n * np.log(np.maximum(n, 1) / expected) - (n - expected)
            weight = np.minimum(weight, np.where(n >= 4 * expected, ratio, 0))
        chosen = np.flatnonzero((here[0] >= 3) & (weight >= TYPICAL))
        left = {int(grams[i]): i for i in chosen}
        for t in toxic if left else ():
            own = _grams(t, size)
            for start in np.flatnonzero(np.isin(own, grams[chosen])):
                if (i := left.pop(int(own[start]), None)) is not None:
                    typical.append((-weight[i], size, t[start:start + size], here[1][i]))
    text, passages, held = b"\n" + b"\n".join(toxic) + b"\n", [], 0
    for _, _, gram, n in sorted(typical):
        if held >= most_bytes:
            break
        if text.count(gram) < max(3, n / 2):
            continue  # mostly part of passages already found
        passages.append(_grown(text, gram))
        held += len(passages[-1])
        text = text.replace(passages[-1], b"\n")
    return passages


def _dictionaries(toxic: Sequence[bytes], ordinary: Sequence[bytes], ordinary_bytes: int) -> tuple[bytes, bytes]:
    """Contents of the ordinary and of the toxic dictionary, equally long; they share the ordinary text."""
    # The most typical come last, where matches are cheapest.
    marks = b"\n".join(reversed(toxic_passages(toxic, ordinary)))
    size = max(16, (ordinary_bytes + len(marks)) // len(ordinary))
    pieces = []
    for t in sorted(ordinary, key=lambda t: (zlib.crc32(t), t)):
        start = zlib.crc32(t[::-1]) % max(1, len(t) - size + 1)
        pieces.append(t[start:start + size])
    usual = b"".join(pieces).ljust(len(marks) + 16)
    return usual, usual[len(marks):] + marks


def train(toxic: Sequence[str], ordinary: Sequence[str], ordinary_bytes: int = 24_000, parts: int = 3) -> ToxicityModel:
    """Build the dictionaries from sampled texts of both kinds and fit the curve.

    Each of ``parts`` parts of the sample is measured with dictionaries built from the
    others, so the curve knows how unseen texts score.  Without texts of both kinds every
    document scores near the share of toxic ones.
    """
    flat = tuple(np.zeros(2 * len(LEVELS) + 1))
    if not toxic or not ordinary:
        return ToxicityModel(b" " * 16, b" " * 16, (6.0 if toxic else -6.0, *flat))
    kinds = [[_plain(t) for t in toxic], [_plain(t) for t in ordinary]]
    savings, y = [], []
    for part in range(parts):
        seen = [[t for i, t in enumerate(kind) if i % parts != part] or kind for kind in kinds]
        distance = _Distance(*_dictionaries(*seen, ordinary_bytes))
        for label, texts in ((1.0, toxic), (0.0, ordinary)):
            savings += map(distance.savings, texts[part::parts])
            y += [label] * len(texts[part::parts])
    return ToxicityModel(*_dictionaries(*kinds, ordinary_bytes), tuple(_logistic(_features(savings), np.array(y))))


def sample(docs: DataFrame, marked: DataFrame, most: int = 1_500,
           most_chars: int = 50_000) -> tuple[list[str], list[str]]:
    """Texts of at most ``most`` labelled documents of each class, chosen by a hash of the id.

    They are on the driver while the model is trained, so a longer text gives one piece of
    ``most_chars`` characters, from a place that the hash decides as well.
    """
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - most_chars, F.lit(0)) + 1)
    piece = F.col("text").substr(start.cast("int") + 1, F.lit(most_chars)).alias("text")
    chosen = []
    for label in (1, 0):
        rows = marked.filter(F.col("label") == label).select("doc_id")
        ids = [r[0] for r in rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()]
        texts = docs.filter(F.col("doc_id").isin(ids)).select("doc_id", piece) if ids else docs.limit(0)
        chosen.append([r["text"] or "" for r in texts.orderBy("doc_id").collect()])
    return chosen[0], chosen[1]


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, doc_id: str = "doc_id",
          text: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` of every whole text, one row per input row.

    NULL and empty texts save nothing and get the lowest score.  Other columns are not read.
    """
    require(docs, [doc_id, text])

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        distance, w = _Distance(model.ordinary, model.toxic), np.array(model.weights)
        for batch in batches:
            x = _features([distance.savings(t) for t in batch])
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))))

    return docs.select(F.col(doc_id).alias("doc_id"), probability(F.col(text)).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, sf_dir: str, held_out: int = 1, folds: int = 3) -> DataFrame:
    """Toxicity of every document; documents of fold ``held_out`` take no part in the training."""
    docs, out = documents(spark, sf_dir), fold("doc_id", folds) == held_out
    model = train(*sample(docs, labels(spark, sf_dir, "toxic").filter(~out)))
    return score(docs, model).select("doc_id", F.coalesce(out, F.lit(False)).alias("held_out"), "score", "predicted")
