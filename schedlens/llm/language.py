"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector is the product of its
letters' vectors, each rotated by its place; a text's profile is the sum of its n-grams'
vectors.  A language's prototype is the sum of its documents' profiles at unit length,
and a document gets the language whose prototype has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm.common import documents, fold, require

UNKNOWN = "und"
SIZE = 1024
#: Characters whose n-grams are summed at once, and distinct n-grams multiplied at once.
_PIECE, _BLOCK = 1 << 20, 16384


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@cache
def _letter(code: int) -> np.ndarray:
    """The random vector of one character, the same in every process; 32 is any gap between words."""
    return np.random.default_rng(code).choice(np.array([-1, 1], np.float32), SIZE)


def _bound(grams: np.ndarray) -> np.ndarray:
    """Vectors of trigrams given as rows of three character codes."""
    letters, place = np.unique(grams, return_inverse=True)
    table, place = np.stack([_letter(int(c)) for c in letters]), place.reshape(grams.shape)
    return np.roll(table, 2, 1)[place[:, 0]] * np.roll(table, 1, 1)[place[:, 1]] * table[place[:, 2]]


def _codes(text: str) -> np.ndarray:
    """Lower-case letters of a text with one gap between, before and after words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    codes = np.concatenate([[32], np.where(_is_letter()[codes], codes, 32), [32]])
    return codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]


def profiles(texts: list[str | None]) -> np.ndarray:
    """One profile per text; texts without letters get zeros.

    Whole texts are read, in pieces of bounded size, so memory does not grow with length.
    """
    out = np.zeros((len(texts), SIZE), np.float32)
    held: list[tuple[int, np.ndarray]] = []
    size = 0

    def settle() -> None:
        nonlocal held, size
        rows = np.array(sorted({i for i, _ in held}))
        owner = np.repeat(np.searchsorted(rows, [i for i, _ in held]), [len(p) - 2 for _, p in held])
        # Number the letters in use, then the trigrams in use; sorting them would cost far more.
        letters = np.flatnonzero(np.bincount(np.concatenate([p for _, p in held])))
        number = np.zeros(int(letters[-1]) + 1, np.int64)
        number[letters] = np.arange(len(letters))
        parts, n = [number[p] for _, p in held], len(letters)
        grams = np.concatenate([(p[:-2] * n + p[1:-1]) * n + p[2:] for p in parts])
        if n <= 160:
            seen = np.bincount(grams, minlength=n**3) > 0
            which = (np.cumsum(seen) - 1)[grams]
            grams = np.flatnonzero(seen)
        else:
            grams, which = np.unique(grams, return_inverse=True)
        triples = letters[np.column_stack([grams // n**2, grams // n % n, grams % n])]
        order = np.argsort(which, kind="stable") if len(grams) > _BLOCK else None
        sorted_which = which if order is None else which[order]
        for at in range(0, len(grams), _BLOCK):
            vectors = _bound(triples[at:at + _BLOCK])
            if order is None:
                w, o = which, owner
            else:
                lo, hi = np.searchsorted(sorted_which, [at, at + _BLOCK])
                w, o = sorted_which[lo:hi] - at, owner[order[lo:hi]]
            for first in range(0, len(rows), 256):  # a dense count table of bounded size
                here = (o >= first) & (o < first + 256) if len(rows) > 256 else slice(None)
                many = min(256, len(rows) - first)
                counts = np.bincount((o[here] - first) * len(vectors) + w[here], minlength=many * len(vectors))
                out[rows[first:first + many]] += counts.reshape(many, -1).astype(np.float32) @ vectors
        held, size = [], 0

    for i, text in enumerate(texts):
        codes = _codes(text or "")
        for at in range(0, len(codes) - 2, _PIECE):
            part = codes[at:at + _PIECE + 2]
            held.append((i, part))
            size += len(part)
            if size >= _PIECE:
                settle()
    if held:
        settle()
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Prototypes:
    """Unit vectors of the learned languages, less what all languages share."""

    languages: tuple[str, ...]
    vectors: np.ndarray
    shared: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """A language and a score from 0 to 1 per text; ties go to the first name."""
        raw = profiles(texts)
        known = np.abs(raw).any(1)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cosines = _unit(_unit(raw) - self.shared) @ self.vectors.T
        best = cosines.argmax(1)
        score = np.where(known, np.clip((1 + cosines[np.arange(len(best)), best]) / 2, 0, 1), 0.0)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], score.astype(float)


def _bundles(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[str, np.ndarray] = {}
    for part in rows:
        for lang, own in part.groupby("lang"):
            texts = own["text"].tolist()
            for at in range(0, len(texts), 512):
                sums[lang] = sums.get(lang, 0) + _unit(profiles(texts[at:at + 512])).sum(0, dtype=np.float64)
    for lang, v in sums.items():
        yield pd.DataFrame({"lang": lang, "k": np.arange(SIZE), "value": v})


def learn(docs: DataFrame, per_language: int = 2_000) -> Prototypes:
    """Prototypes from ``text`` and non-null ``lang``.

    About ``per_language`` documents of each language are bundled, chosen by a hash of the
    id; languages with fewer use all.  Only the bundles reach the driver.
    """
    rows = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    chosen = rows.select("doc_id", "text", "lang").join(F.broadcast(counts), "lang").filter(
        F.pmod(F.xxhash64("doc_id"), F.col("n")) < per_language)
    sums = (chosen.select("lang", "text").mapInPandas(_bundles, "lang string, k int, value double")
            .groupBy("lang", "k").agg(F.sum("value").alias("value")).toPandas())
    if sums.empty:
        return Prototypes((), np.zeros((0, SIZE)), np.zeros(SIZE))
    table = sums.pivot(index="lang", columns="k", values="value").sort_index()
    vectors = _unit(table.to_numpy())
    shared = vectors.mean(0) if len(vectors) > 1 else np.zeros(SIZE)
    return Prototypes(tuple(table.index), _unit(vectors - shared).astype(np.float32), shared.astype(np.float32))


def identify(docs: DataFrame, prototypes: Prototypes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text, one row per input row.

    Texts that are NULL or hold no letter get ``und`` and 0.  Other columns are not read.
    """
    require(docs, [doc_id, text])

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = [], []
            for at in range(0, len(batch), 512):
                n, s = prototypes.predict(batch.iloc[at:at + 512].tolist())
                names += n
                scores.append(s)
            yield pd.DataFrame({"lang_pred": names, "score": np.concatenate(scores) if scores else []})

    return docs.select(F.col(doc_id).alias("doc_id"), predicted(F.col(text)).alias("_p")).select("doc_id", "_p.*")


def languages(spark: SparkSession, sf_dir: str, held_out: int = 0, folds: int = 5) -> DataFrame:
    """Language of every document; documents of fold ``held_out`` take no part in the learning."""
    docs, out = documents(spark, sf_dir), F.coalesce(fold("doc_id", folds) == held_out, F.lit(False))
    return identify(docs, learn(docs.filter(~out))).select("doc_id", out.alias("held_out"), "lang_pred", "score")
