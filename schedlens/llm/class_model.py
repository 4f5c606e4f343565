"""Log-probability of texts under a class-based bigram model, trained on the corpus itself.

Words are put into classes by exchange clustering: a word moves to the class that raises the
likelihood of the class bigrams most.  A word's probability is then that of its class after
the class before it, times the word's share of its class.  The steps:

1. words are counted over all training texts;
2. texts are stored once as frequency ranks, so that later passes read numbers, not text;
3. the most frequent words are clustered by exchange, on the table of their bigrams;
4. every other word that occurs twice or more joins the class that suits its neighbours best;
5. class bigrams are counted over all training texts.

The `ranked` most frequent words are sent to every executor.  Rarer ones form one class of
their own; they are looked up in the whole table of word counts by a join, so each word has its
exact count at any size of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm.common import BATCH_BYTES, documents, fold, keep, parts, require

#: Word classes, besides the one of rare and unknown words.
CLASSES = 64
#: Most frequent words, whose bigrams drive the exchange; their table has at most CORE x CORE cells.
CORE = 2048
#: Most frequent words with a class of their own choice; 12 bytes each on every executor.
RANKED = 1 << 20
#: Weight, in tokens, of the class shares that smooth each row of class bigrams.
PRIOR = 20.0
#: What ends a text.  A space is never part of a word.
END = b" "
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 1 << 17
#: Numbers in one array of a task; longer batches are worked through in parts.
PART = 1 << 19


def _words(text: bytes | None) -> list[bytes]:
    """A text's words and its end; only A-Z are lower-cased."""
    return [*(text or b"").lower().split(), END]


def _hashes(words: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """``h, c``: how often each word occurs in ``text``; every text also counts one end."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for t in batch.column("text"):
                found.update(_words(t.as_py()))
            if len(found) > COUNTED_WORDS:
                yield counted(found)
                found.clear()
        yield counted(found)

    def counted(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(_hashes(found)), pa.array(np.fromiter(found.values(), np.int64, len(found)))], ["h", "c"])

    return (texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "h long, c long")
            .groupBy("h").agg(F.sum("c").alias("c")))


def _frequent(words: DataFrame, ranked: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of at most ``ranked`` words with a count of 2 or more, by falling count."""
    sizes = sorted(words.filter("c > 1").groupBy("c").count().collect(), key=lambda r: -r["c"])
    least, n = 2, 0
    for c, here in sizes:  # words with equal counts stay together
        n += here
        if n > ranked:
            least = c + 1
            break
    top = words.filter(F.col("c") >= least).toArrow()
    h, c = top["h"].to_numpy(), top["c"].to_numpy()
    order = np.lexsort((h, -c))
    return h[order], c[order]


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange(bigrams: np.ndarray, classes: int, rounds: int = 12) -> np.ndarray:
    """The class of every word, from a table of how often each word follows each other.

    Words start dealt out by frequency.  Then each in turn leaves its class and joins the one
    that gives the class bigrams the highest likelihood, until no word moves.
    """
    n = len(bigrams)
    of = np.arange(n) % classes
    member = np.zeros((n, classes))
    member[np.arange(n), of] = 1
    table = member.T @ bigrams @ member
    for _ in range(rounds):
        moved = 0
        for w in range(n):
            after, before, self_ = bigrams[w] @ member, bigrams[:, w] @ member, bigrams[w, w]
            old = of[w]
            after[old] -= self_
            before[old] -= self_
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_
            # Wherever the word goes, its neighbours' classes keep their bigrams with it.
            rows, columns, diagonal = table.sum(1) + before, table.sum(0) + after, np.diag(table)
            gain = (_x_log_x(table + after) - _x_log_x(table)).sum(1) + (_x_log_x(table.T + before) - _x_log_x(table.T)).sum(1)
            gain += _x_log_x(diagonal + after + before + self_) - _x_log_x(diagonal + after) - _x_log_x(diagonal + before) + _x_log_x(diagonal)
            gain -= _x_log_x(rows + after.sum() + self_) - _x_log_x(rows) + _x_log_x(columns + before.sum() + self_) - _x_log_x(columns)
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            table[new] += after
            table[:, new] += before
            table[new, new] += self_
            member[w, old], member[w, new], of[w] = 0, 1, new
            moved += new != old
        if not moved:
            break
    return of


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of all words of a batch in one row, each text after an end, and which are such starts."""
    ids = batch.column("ids")
    lengths = np.diff(ids.offsets.to_numpy())
    flat = ids.flatten().to_numpy()
    starts = np.zeros(len(flat), bool)
    starts[np.cumsum(lengths) - lengths] = True
    return flat, starts


def _sums(texts: DataFrame, keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``k, n``: how often each key occurs that ``keys`` makes of neighbouring ranks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "ids", PART):
            flat, starts = _flat(part)
            end = flat[-1]  # every text ends with the same rank
            before = np.where(starts, end, np.roll(flat, 1))
            k, n = np.unique(keys(before.astype(np.int64), flat.astype(np.int64)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(n)], ["k", "n"])
    return texts.select("ids").mapInArrow(count, "k long, n long").groupBy("k").agg(F.sum("n").alias("n"))


def _table(sums: DataFrame, size: int) -> np.ndarray:
    rows = sums.toArrow()
    out = np.zeros(size * size)
    out[rows["k"].to_numpy()] = rows["n"].to_numpy()
    return out.reshape(size, size)


def likeliest_classes(batches: Iterable[pa.RecordBatch], weight: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``w, cls`` from ``w, s``: the class of each word that the ``side, n`` of its neighbours speak for most.

    Row ``side`` of ``weight`` says what such a neighbour adds to each class.
    """
    for part in parts(batches, "s", PART // weight.shape[1]):
        lists = part.column("s")
        pairs, ends = lists.flatten(), np.cumsum(np.diff(lists.offsets.to_numpy()))
        gain = weight[pairs.field("side").to_numpy()] * pairs.field("n").to_numpy()[:, None]
        best = np.argmax(np.add.reduceat(gain, np.append(0, ends[:-1])), 1)
        yield pa.RecordBatch.from_arrays([part.column("w"), pa.array(best.astype(np.int32))], ["w", "cls"])


def _placed(texts: DataFrame, core: np.ndarray, bigrams: np.ndarray, words: int, classes: int) -> np.ndarray:
    """The class of every ranked word, given those of the core.

    A word joins the class whose neighbours among the core are the likeliest to be its own;
    one that is never next to a core word joins the largest class.
    """
    size, n = len(core), 2 * classes
    member = np.zeros((size, classes))
    member[np.arange(size), core] = 1
    table = member.T @ bigrams @ member + 0.5
    # Row c: what a neighbour of class c before (first half) or after a word says for each class.
    weight = np.log(table * table.sum() / np.outer(table.sum(1), table.sum(0)))
    weight = np.concatenate([weight, weight.T])

    def neighbours(before: np.ndarray, after: np.ndarray) -> np.ndarray:
        left = (after >= size) & (after < words) & (before < size)
        right = (before >= size) & (before < words) & (after < size)
        return np.concatenate([after[left] * n + core[before[left]],
                               before[right] * n + classes + core[after[right]]])

    found = _sums(texts, neighbours).select(F.expr(f"k div {n}").alias("w"), F.struct(
        (F.col("k") % n).alias("side"), "n").alias("s")).groupBy("w").agg(F.collect_list("s").alias("s"))
    rows = found.mapInArrow(lambda batches: likeliest_classes(batches, weight), "w long, cls int").toArrow()
    of = np.full(words, np.argmax(table.sum(1)), np.int64)
    of[:size] = core
    of[rows["w"].to_numpy()] = rows["cls"].to_numpy()
    return of


@dataclass(frozen=True)
class Words:
    """The ranked words of a corpus, in order of their hashes."""

    hashes: np.ndarray
    ranks: np.ndarray

    def look_up(self, h: np.ndarray) -> np.ndarray:
        """Ranks of hashed words; the number of ranked words stands for all others."""
        if not len(self.hashes):
            return np.zeros(len(h), np.int32)
        at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
        return np.where(self.hashes[at] == h, self.ranks[at], len(self.hashes)).astype(np.int32)


def _encoded(docs: DataFrame, words: Words) -> DataFrame:
    """``row, doc_id, held_out, ids, rare``: each text's ranks, and the hashes of its unranked words."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in parts(batches, "text", BATCH_BYTES):
            texts = [_words(t.as_py()) for t in part.column("text")]
            h = _hashes([w for words in texts for w in words])
            ids = known.look_up(h)
            unranked = ids == len(known.hashes)
            ends = np.cumsum([0, *map(len, texts)])
            rare_ends = np.append(0, np.cumsum(unranked))[ends]
            lists = [pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(x))
                     for at, x in ((ends, ids), (rare_ends, h[unranked]))]
            yield pa.RecordBatch.from_arrays([*map(part.column, columns), *lists], [*columns, "ids", "rare"])

    columns = ["row", "doc_id", "held_out"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(*columns, F.col("text").cast("binary").alias("text")).mapInArrow(
        encode, f"row long, doc_id {id_type}, held_out boolean, ids array<int>, rare array<long>")


def class_model_scores(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text",
                       classes: int = CLASSES, core: int = CORE, ranked: int = RANKED) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity`` for every row.

    The model learns from the rows where ``held_out`` is false.  Scores are log10 probabilities
    of the whole text and its end: ``score`` under the class model, ``base_score`` under single
    word counts with half a count added to each.  Both give words not seen in training, taken
    together, one share.  ``perplexity`` is per token of ``score``.

    NULL and empty texts are an end only.  Without training rows every word is certain (score 0).
    Repeated rows and ids are scored and learnt from each time; other columns are not read.
    """
    require(docs, [doc_id, text])
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    counts = keep(count_words(texts.filter("NOT held_out")), "word-counts", BATCH_BYTES)
    distinct, tokens = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("c"), F.lit(0))).first()
    h, c = _frequent(counts, ranked)
    order = np.argsort(h)
    words = Words(h[order], order.astype(np.int32))
    n = len(h)
    encoded = keep(_encoded(texts, words), "ranked-texts", BATCH_BYTES)
    learnt = encoded.filter("NOT held_out")

    size = min(core, n)
    of = np.zeros(0, np.int64)
    if size:
        bigrams = _table(_sums(learnt, lambda b, a: (b * size + a)[(b < size) & (a < size)]), size)
        of = _placed(learnt, exchange(bigrams, min(classes, size)), bigrams, n, min(classes, size))
    of = np.append(of, classes).astype(np.int16)  # the last rank and class are those of rare words
    k = classes + 1
    follows = _table(_sums(learnt, lambda b, a: of[b].astype(np.int64) * k + of[a]), k)

    # Half a count for every word, and for all unknown words together, which are rare ones.
    held = np.bincount(of[:-1], weights=c + 0.5, minlength=k).astype(float)
    held[-1] = tokens - c.sum() + 0.5 * (distinct - n + 1)
    share = held / held.sum()
    steps = np.log10(np.maximum((follows + PRIOR * share) / (follows.sum(1, keepdims=True) + PRIOR), 1e-300))
    emit = np.append(np.log10((c + 0.5) / held[of[:-1]]), 0.0).astype(np.float64)
    single = np.append(np.log10((c + 0.5) / held.sum()), 0.0)
    model = docs.sparkSession.sparkContext.broadcast((of, steps, emit, single))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, steps, emit, single = model.value
        for part in parts(batches, "ids", PART):
            flat, starts = _flat(part)
            before = np.where(starts, flat[-1], np.roll(flat, 1))
            at = np.flatnonzero(starts)
            sums = [np.add.reduceat(x, at) for x in (steps[of[before], of[flat]] + emit[flat], single[flat],
                                                     np.ones(len(flat), np.int64), (flat < len(of) - 1).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [part.column(c) for c in ("row", "doc_id", "held_out")] + [pa.array(s) for s in sums],
                ["row", "doc_id", "held_out", "s", "b", "n_tokens", "n_ranked"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    scored = encoded.select("row", "doc_id", "held_out", "ids").mapInArrow(
        score, f"row long, doc_id {id_type}, held_out boolean, s double, b double, n_tokens long, n_ranked long")
    # Rare words: counted per text, then looked up in the whole table of word counts.
    rare = encoded.select("row", F.explode("rare").alias("h")).groupBy("row", "h").agg(F.count(F.lit(1)).alias("tf"))
    log = F.log10(F.coalesce("c", F.lit(0)) + 0.5)
    rare = rare.join(counts, "h", "left").groupBy("row").agg(
        F.sum(F.col("tf") * (log - F.lit(float(np.log10(held[-1]))))).alias("_s"),
        F.sum(F.col("tf") * (log - F.lit(float(np.log10(held.sum()))))).alias("_b"),
        F.sum(F.when(F.col("c").isNotNull(), F.col("tf"))).alias("_known"))
    total = F.col("s") + F.coalesce("_s", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_ranked") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("b") + F.coalesce("_b", F.lit(0.0))).alias("base_score"),
        total.alias("score"), F.pow(F.lit(10.0), -total / F.col("n_tokens")).alias("perplexity"))


def corpus_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of the folder's documents; every fifth, by a checksum of its id, is held out of training."""
    docs = documents(spark, sf_dir)
    return class_model_scores(docs, fold("doc_id", 5) == 1)
