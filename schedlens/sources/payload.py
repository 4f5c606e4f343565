"""Typed argument rows from the ``key=value`` payload text of kernel events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pairs are separated by whitespace that is followed by a word and '='; values
# such as thread names may themselves contain spaces.
PAIR_SPLIT = r"\s+(?=\w+=)"


def _trimmed(text: Column) -> Column:
    """Without white space of any kind at both ends."""
    return F.trim(text, F.lit(" \t\n\x0b\f\r"))


def _pairs(text: Column, name: Column) -> Column:
    """The pairs of one payload text, each with its place; parts without '=' are none."""
    def pair(part: Column, place: Column) -> Column:
        value = _trimmed(F.substr(part, F.instr(part, "=") + 1))
        return F.when(F.instr(part, "=") > 0, F.struct(
            F.substring_index(part, "=", 1).alias("key"), place.alias("place"), value.alias("value"), name.alias("name")))

    return F.array_compact(F.transform(F.split(_trimmed(text), PAIR_SPLIT), pair))


def parse_event_args(events: DataFrame) -> DataFrame:
    """One row per ``(trace_id, id, key)`` of every event with payload text.

    ``string_value`` is the trimmed raw value; ``int_value`` is set when the value
    is an optional minus sign and digits that fit 64 bits.  When a key repeats in
    one payload the last one wins.  Copies of an event meet as whole texts and are split
    into pairs afterwards, so only events are shuffled and sorted, never their pairs.
    """
    copies = Window.partitionBy("trace_id", "id").orderBy("id")
    texts = F.collect_set(F.struct("name", "args")).over(
        copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    once = (events.filter(F.col("args").isNotNull())
            .select("trace_id", "id", texts.alias("_texts"), F.lag(F.lit(1)).over(copies).alias("_earlier"))
            .filter(F.col("_earlier").isNull()))
    pairs = F.flatten(F.transform("_texts", lambda t: _pairs(t["args"], t["name"])))
    # Sorted by key and place, the last pair of a key stands before another key or the end.
    last = F.filter("_pairs", lambda p, i: ~F.get("_pairs", i + 1)["key"].eqNullSafe(p["key"]))
    kv = once.select("trace_id", "id", F.sort_array(pairs).alias("_pairs")).select("trace_id", "id", F.inline(last))
    v = F.col("value")
    return kv.select(
        "trace_id", "id", "name", "key",
        F.when(v.rlike(r"^-?\d+$"), v.try_cast("long")).alias("int_value"),
        v.alias("string_value"))
