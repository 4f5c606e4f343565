"""Mix sources to target weights.

A token budget flows down a tree of domains, languages and sources by the nodes' weights.
A node that cannot spend its share leaves the rest to its siblings; only what a whole
branch cannot spend goes to the branch's own siblings.  Each source then contributes the
first documents of a seeded random order until its budget is met, repeated over epochs
where it may be used more than once.  Built from DataFrame operations only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedlens.llm.common import documents, keep, require, words_of

#: Ranges of a source's random order that are summed and ranked apart from each other.
RANGES = 256
LEVELS = ("domain", "lang", "source")
#: Weights of the default mix; nodes that are not named weigh 1.
TARGET = {("long",): 1.0, ("article",): 3.0, ("short",): 1.0, ("article", "en"): 3.0, ("long", "en"): 3.0}


def length_domain(n_tokens: Column) -> Column:
    """The form of a text by its length: ``short``, ``article`` or ``long``."""
    return F.when(n_tokens < 100, "short").when(n_tokens < 2_000, "article").otherwise("long")


def _weight(path: Sequence[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    named = {k: v for k, v in weights.items() if len(k) == len(path)}
    out = F.lit(1.0)
    for key, value in named.items():
        same = F.lit(True)
        for column, name in zip(path, key):
            same = same & (F.col(column) == name)
        out = F.when(same, F.lit(float(value))).otherwise(out)
    return out


def budgets(supply: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float],
            budget: float | None, share: float, max_epochs: float) -> DataFrame:
    """``levels, tokens, budget`` for every leaf of ``supply`` (``levels, tokens``).

    ``budget`` tokens in all, or ``share`` of the supply.  Within one parent, children are
    filled in proportion to their weights; a child stops at ``max_epochs`` times its supply
    and the others share what it leaves.  Children of weight 0 get nothing.
    """
    levels = list(levels)
    wanted = F.lit(True)
    for i in range(len(levels)):
        wanted = wanted & (_weight(levels[:i + 1], weights) > 0)
    leaves = supply.withColumn("_cap", F.when(wanted, F.col("tokens") * F.lit(float(max_epochs))).otherwise(0.0))
    total = F.lit(float(budget)) if budget is not None else F.sum("tokens") * F.lit(float(share))
    nodes = leaves.agg(F.least(total, F.sum("_cap")).alias("budget")).withColumn("_root", F.lit(1))
    above = ["_root"]
    for i in range(len(levels)):
        path = levels[:i + 1]
        w = F.greatest(_weight(path, weights), F.lit(1e-12))
        children = (leaves.withColumn("_root", F.lit(1)).groupBy("_root", *path).agg(F.sum("_cap").alias("_cap"))
                    .withColumn("_w", w).join(nodes, above))
        family = Window.partitionBy(*above)
        order = family.orderBy(F.col("_cap") / F.col("_w"), levels[i])
        before = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        after = F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("_full", F.col("_cap") / F.col("_w") * after + before <= F.col("budget"))
        spent = F.coalesce(F.sum(F.when(F.col("_full"), F.col("_cap"))).over(family), F.lit(0.0))
        open_weight = F.sum(F.when(~F.col("_full"), F.col("_w"))).over(family)
        nodes = children.withColumn("budget", F.when(F.col("_full"), F.col("_cap")).otherwise(
            (F.col("budget") - spent) * F.col("_w") / open_weight)).select("_root", *path, "budget")
        above = ["_root", *path]
    return leaves.join(nodes.drop("_root"), levels).select(*levels, "tokens", "budget")


def select_documents(rows: DataFrame, plan: DataFrame, levels: Sequence[str], seed: int) -> DataFrame:
    """Add ``budget`` and ``copies``, how often each document is used, to ``doc_id, levels, n_tokens``.

    Whole epochs use every document of a leaf once.  The last, partial one takes the
    documents that begin within the rest of the budget, in the epoch's own random order.
    The order is cut into ranges of a hash, so that a leaf with most of all rows is ranked
    by many tasks.
    """
    levels = list(levels)
    x = rows.join(plan, levels)
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0)
    x = x.withColumn("_epoch", epochs.cast("int"))
    x = x.withColumn("_rest", F.col("budget") - F.col("_epoch") * F.col("tokens"))
    x = x.withColumn("_key", F.xxhash64(F.lit(seed), "_epoch", "doc_id"))
    x = x.withColumn("_range", F.shiftrightunsigned("_key", 56).cast("int"))
    held = x.groupBy(*levels, "_range").agg(F.sum("n_tokens").alias("_sum"))
    earlier = Window.partitionBy(*levels).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select(*levels, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = (Window.partitionBy(*levels, "_range").orderBy("_key", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    x = x.withColumn("_start", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(starts, [*levels, "_range"])
    copies = F.col("_epoch") + (F.col("_start") + F.col("_before") < F.col("_rest")).cast("int")
    return x.select("doc_id", *levels, "n_tokens", "budget", copies.alias("copies"))


def mix(docs: DataFrame, levels: Sequence[str] = LEVELS, weights: Mapping[tuple[str, ...], float] = TARGET,
        budget: float | None = None, share: float = 0.6, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How often to use each document so that the mix meets the target weights.

    ``levels`` are columns of ``docs`` from the root down; ``domain`` is derived from the
    length where the table has no such column.  ``weights`` maps paths from the root to
    weights.  A token is a word; documents without words are never used.  One result row
    per input row: ``doc_id``, the levels (NULL names become ``unknown``), ``n_tokens``,
    the leaf's ``budget`` and ``copies``.  Rows that repeat an id share its place in the
    random order.  Other columns are not read.
    """
    levels = list(levels)
    require(docs, ["doc_id", "text", *(x for x in levels if x != "domain")])
    n = F.size(words_of(F.col("text"))).cast("long")
    rows = docs.select("doc_id", n.alias("n_tokens"), *(F.coalesce(F.col(x).cast("string"), F.lit("unknown")).alias(x)
                                                     for x in levels if x in docs.columns))
    if "domain" in levels and "domain" not in docs.columns:
        rows = rows.withColumn("domain", length_domain(F.col("n_tokens")))
    rows = keep(rows.select("doc_id", *levels, "n_tokens"), "mix-rows")
    supply = rows.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"))
    plan = keep(budgets(supply, levels, weights, budget, share, max_epochs), "mix-budgets")
    chosen = select_documents(rows, plan, levels, seed)
    return chosen.withColumn("copies", F.when(F.col("n_tokens") > 0, F.col("copies")).otherwise(0))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use of every document of the folder in the default mix."""
    return mix(documents(spark, sf_dir))
