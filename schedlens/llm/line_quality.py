"""Line-first cleaning: drop the bad lines of a document, then documents that lost too much.

Each line with a word is judged: does it end like a sentence or run on in the next line, is it a row
of links or table cells, is it site boilerplate, is it symbol noise.  Failing lines are
removed.  A document is kept when enough of its text is left and its word counts pass
the base rules.  Everything is a row-local column expression: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedlens.llm.common import WHITE_SPACE, documents, replaced, require, without_white_space, words_of

SYMBOLS = "#*$%&|<>"
#: What may close a line of prose, besides a letter after a long sentence.
LINE_ENDS = r"[.!?:;,\"'”’»…)\]。！？।॥؟۔؛،]\s*$"
#: Characters from which on a line may be part of wrapped prose; menu entries are shorter.
WRAPPED_LINE = 30
#: Cell and link separators of menus, breadcrumbs and tables.
SEPARATORS = "|»›•·"
#: Phrases of site furniture, lower case; they condemn short lines only.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "back to top", "click here", "enable javascript", "log in",
    "privacy policy", "read more", "share this", "sign up", "skip to content", "subscribe to", "terms of use",
)

# DuckDB SQL for the counts that need no word windows: a check on the column expressions.
LINE_QUALITY_COUNTS_SQL = r"""
SELECT doc_id,
       len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS n_words,
       length(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(coalesce(text, ''), '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len([x for x in string_split(coalesce(text, ''), chr(10)) if regexp_matches(x, '[^\x20\x09-\x0D]')])
     - len(list_distinct([x for x in string_split(coalesce(text, ''), chr(10))
                          if regexp_matches(x, '[^\x20\x09-\x0D]')])) AS n_dup_lines
FROM documents
"""


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(replaced(text, characters))


def _runs_on(lines: Column, i: Column) -> Column:
    """Whether line ``i`` of a paragraph is wrapped: its sentence goes on in the next line."""
    following = F.get(lines, i + 1)
    return (F.length(F.get(lines, i)) >= WRAPPED_LINE) & following.isNotNull() & (
        following.rlike(r"^\s*[\p{Ll}\p{Lo}]") | F.element_at(lines, -1).rlike(LINE_ENDS))


def line_passes(line: Column, runs_on: Column, max_words_boilerplate: int = 20) -> Column:
    """Whether one line with at least a word is text worth keeping."""
    letters = F.length(replaced(line, WHITE_SPACE))
    gaps = _count(line, " ") + 1
    ends_well = line.rlike(LINE_ENDS) | (gaps >= 12) | runs_on
    navigation = (_count(line, SEPARATORS) >= 3) & (_count(line, SEPARATORS) * 8 >= gaps)
    noisy = (_count(line, SYMBOLS) * 10 > letters) | (_count(line, "!?") * 3 > gaps + 3)
    low = F.lower(line)
    furniture = F.lit(False)
    for phrase in BOILERPLATE:
        furniture = furniture | low.contains(phrase)
    return ends_well & ~navigation & ~noisy & ~(furniture & (gaps <= max_words_boilerplate))


def clean_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50,
                max_repeated: float = 0.5, min_left: float = 0.5) -> DataFrame:
    """Clean every document line by line; one result row per input row, repeated rows included.

    Returns ``doc_id``, ``cleaned_text`` (the lines that passed, or were blank between
    them), the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, the verdicts ``base_failed`` and ``kept``, and ``n_lines``,
    ``n_bad_lines``, ``left_share``.  NULL and empty texts have no words and fail.  Other columns of
    ``docs`` are not read, so their names cannot clash.
    """
    require(docs, [doc_id, text])
    body = F.coalesce(F.col(text), F.lit(""))
    x = docs.select(F.col(doc_id).alias("doc_id"), body.alias("_t"), words_of(F.col(text)).alias("_w"),
                    F.transform(F.split(body, r"\n[\x20\x09-\x0D]*\n"), lambda p: F.filter(
                        F.split(p, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))).alias("_paragraphs"))
    x = x.withColumn("_lines", F.flatten("_paragraphs"))
    # One hash per window of three words; equal windows get equal hashes.
    window = F.transform(F.sequence(F.lit(1), F.size("_w") - 2), lambda i: F.xxhash64(
        F.element_at("_w", i), F.element_at("_w", i + 1), F.element_at("_w", i + 2)))
    x = x.select("*", F.size("_w").cast("long").alias("n_words"),
                 F.when(F.size("_w") >= 3, window).otherwise(F.array().cast("array<bigint>")).alias("_h"))
    # Only texts with a repeated window pay for the sort that finds its places.
    x = x.withColumn("_s", F.when(
        F.size(F.array_distinct("_h")) < F.size("_h"),
        F.array_sort(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    last = F.size("_s") - 1
    twice = F.filter("_s", lambda e, k: (
        ((k > 0) & (F.get("_s", F.greatest(k - 1, F.lit(0)))["h"] == e["h"]))
        | ((k < last) & (F.get("_s", k + 1)["h"] == e["h"]))))
    covered = F.flatten(F.transform(twice, lambda e: F.array(e["i"], e["i"] + 1, e["i"] + 2)))
    x = x.withColumn("n_repeat_words", F.when(F.col("_s").isNull(), F.lit(0))
                     .otherwise(F.size(F.array_distinct(covered))).cast("long"))
    x = x.withColumn("_good", F.flatten(F.transform("_paragraphs", lambda lines: F.filter(
        lines, lambda s, i: line_passes(s, _runs_on(lines, i))))))
    all_chars = without_white_space(F.col("_t"))
    x = x.select("doc_id", F.array_join("_good", "\n").alias("cleaned_text"), "n_words",
                 F.length(all_chars).cast("long").alias("word_chars"),
                 _count(F.col("_t"), SYMBOLS).cast("long").alias("n_symbols"),
                 (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                 "n_repeat_words", F.size("_lines").cast("long").alias("n_lines"),
                 (F.size("_lines") - F.size("_good")).cast("long").alias("n_bad_lines"))
    left = F.length(replaced(F.col("cleaned_text"), WHITE_SPACE)) / F.greatest("word_chars", F.lit(1))
    x = x.withColumn("left_share", left.cast("double")).withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (F.col("n_repeat_words") > F.lit(max_repeated) * F.col("n_words")))
    kept = ~F.col("base_failed") & (F.col("left_share") >= min_left)
    return x.select("doc_id", "cleaned_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", kept.alias("kept"), "n_lines", "n_bad_lines", "left_share")


def line_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, lines lost and the verdict for every document of the folder."""
    return clean_lines(documents(spark, sf_dir)).drop("cleaned_text")
