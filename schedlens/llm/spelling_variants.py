"""Spelling variants: words one letter apart from a far more frequent word.

Words that differ by one inserted, deleted or replaced letter share their first or their last
half.  They meet in blocks, one per half, and each block holds a bit-sliced index: for every
position and letter, the set of the block's words with that letter there, as the bits of one
integer.  A word is compared with its whole block at once.  Going through its letters, three
sets are kept: words equal so far, words with one letter replaced, and words with one letter
more, which are read one position ahead.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedlens.llm.common import BATCH_BYTES, join_measured, keep, require

#: A run of Latin letters, accented ones included.
LETTERS = "A-Za-zÀ-ÿ"
#: Words of one index; a larger block is split over several tasks.
BLOCK_WORDS = 1 << 16
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 1 << 17


def word_counts(docs: DataFrame, min_letters: int = 7, min_count: int = 2, text: str = "text") -> DataFrame:
    """``word, n``: runs of at least ``min_letters`` Latin letters and how often they occur.

    Only A-Z are lower-cased.  NULL texts have no words; words with fewer than ``min_count``
    occurrences are left out.
    """
    require(docs, [text])
    run = re.compile(f"[{LETTERS}]{{{int(min_letters)},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for t in batch["text"]:
                found.update(run.findall(t.encode("utf-8", "replace").lower().decode("utf-8")))
            if len(found) > COUNTED_WORDS:
                yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                found.clear()
        if found:
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    texts = docs.select(F.col(text).alias("text")).filter(F.col("text").isNotNull())
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(
        F.col("n") >= min_count)


def index_words(words: list[str]) -> dict[tuple[int, str], int]:
    """For each position and letter, the words with that letter there; bit j stands for word j."""
    size = len(words) // 8 + 1
    sets: dict[tuple[int, str], bytearray] = {}
    for j, word in enumerate(words):
        for key in enumerate(word):
            bits = sets.get(key)
            if bits is None:
                bits = sets[key] = bytearray(size)
            bits[j >> 3] |= 1 << (j & 7)
    return {key: int.from_bytes(bits, "little") for key, bits in sets.items()}


def one_letter_off(word: str, index: dict[tuple[int, str], int], same: int, longer: int, shared: int = 0) -> int:
    """The indexed words that become ``word`` by replacing or deleting one letter, as bits.

    ``same`` and ``longer`` are the indexed words as long as ``word`` and one letter longer;
    all indexed words share the first ``shared`` letters of ``word``.
    """
    equal, replaced, ahead = same | longer, 0, 0
    for i in range(shared, len(word)):
        here = index.get((i, word[i]), 0)
        ahead = (ahead | equal) & index.get((i + 1, word[i]), 0)
        replaced = replaced & here | equal & ~here
        equal &= here
        if not equal | replaced | ahead:
            return 0
    return replaced & same | (ahead | equal) & longer


def _bits(found: int) -> Iterator[int]:
    while found:
        low = found & -found
        yield low.bit_length() - 1
        found ^= low


def _block_pairs(short: int, from_end: bool, rows: list[tuple[str, int, bool, bool]]) -> Iterator[tuple[str, str, int]]:
    """``word, near, near_n`` of one block, whose ``rows`` are ``word, n, held, asks``."""
    held = [(word, n) for word, n, is_held, _ in rows if is_held]
    half, turn = short // 2, -1 if from_end else 1
    index = index_words([word[::turn] for word, _ in held])
    longer = int("".join("1" if len(word) > short else "0" for word, _ in reversed(held)) or "0", 2)
    same = ((1 << len(held)) - 1) ^ longer
    for word, n, _, asks in rows:
        if not asks:
            continue
        for j in _bits(one_letter_off(word[::turn], index, same, longer, short - half if from_end else half)):
            other, other_n = held[j]
            if len(other) == short:
                yield word, other, other_n
            elif not (from_end and other[:half] == word[:half]):  # else the block of the first half has it
                yield word, other, other_n
                yield other, word, n


def _blocks(keys: pd.DataFrame) -> Iterator[tuple[int, int]]:
    """First and last row of every block but the last one of sorted rows."""
    new = np.zeros(len(keys), bool)
    for c in keys:
        values = keys[c].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    starts = [0, *np.flatnonzero(new).tolist()]
    return zip(starts, starts[1:])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every pair of ``words`` (``word, n``) one letter apart, both ways round."""
    length = F.length("word")
    halves = []
    for short in (length, length - 1):  # the shorter word of a pair is as long as this one, or one letter shorter
        half = F.floor(short / 2).cast("int")
        for from_end, part in ((False, F.substring("word", F.lit(1), half)),
                               (True, F.substring("word", half - short, short - half))):
            halves.append(F.struct(short.alias("short"), F.lit(from_end).alias("from_end"), part.alias("part")))
    key = ["short", "from_end", "part"]
    rows = words.select("word", "n", F.explode(F.array(*halves)).alias("_h")).select("word", "n", "_h.*")
    large = keep(rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") > BLOCK_WORDS)
                 .select(*key, F.ceil(F.col("_c") / BLOCK_WORDS).cast("int").alias("_ways")), "large-blocks")
    asks = F.length("word") == F.col("short")
    way = F.pmod(F.xxhash64("word"), F.col("_ways")).cast("int")
    # A large block's words are dealt to several indexes, and each word asks all of them.
    places = F.when(F.col("_ways").isNull(), F.array(F.struct(F.lit(0).alias("way"), F.lit(True).alias("held"), asks.alias("asks"))))
    places = places.otherwise(F.transform(F.sequence(F.lit(0), F.col("_ways") - 1), lambda i: F.struct(
        i.alias("way"), (i == way).alias("held"), asks.alias("asks"))))
    dealt = (join_measured(rows, large, key, "left").select(*key, "word", "n", F.explode(places).alias("_p"))
             .select(*key, "_p.*", "word", "n").filter("held OR asks"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_rows = None
        for batch in batches:  # sorted by block; the last block of a batch may go on in the next one
            if open_rows is not None:
                batch = pd.concat([open_rows, batch], ignore_index=True)
            found, last = [], 0
            for first, last in _blocks(batch[[*key, "way"]]):
                found += pairs(batch, first, last)
            open_rows = batch.iloc[last:]
            yield pd.DataFrame(found, columns=["word", "near", "near_n"])
        if open_rows is not None:
            yield pd.DataFrame(pairs(open_rows, 0, len(open_rows)), columns=["word", "near", "near_n"])

    def pairs(batch: pd.DataFrame, first: int, last: int) -> Iterator[tuple[str, str, int]]:
        if last - first > 1:
            rows = [batch[c].array[first:last] for c in ("word", "n", "held", "asks")]
            yield from _block_pairs(int(batch["short"].array[first]), bool(batch["from_end"].array[first]), list(zip(*rows)))

    return (dealt.repartition(*key, "way").sortWithinPartitions(*key, "way")
            .mapInPandas(search, "word string, near string, near_n long"))


def spelling_variants(docs: DataFrame, ratio: int = 10, text: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of 7 letters or more that occurs twice.

    ``form`` is the most frequent word one letter away, if it occurs at least ``ratio`` times
    as often; of equally frequent ones the first in code-point order.  ``root`` follows the
    forms to the last one, and is the word itself where there is none.  NULL texts and empty
    tables have no words.  Repeated rows count each time; other columns are not read.
    """
    words = keep(word_counts(docs, text=text), "words", BATCH_BYTES)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("b"))
    near = near.select("word", "n_near", F.col("b.near").alias("near"), (-F.col("b.less")).alias("near_n"))
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = keep(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    roots = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Every form is `ratio` times as frequent, so chains are short; each round doubles the steps taken.
    most = found.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        roots = keep(roots, "roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
