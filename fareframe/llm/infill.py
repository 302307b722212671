"""Reorder documents for training a model to fill in the middle of a text.

A text is cut between units, such as lines, into a prefix, a middle and a suffix.  Markers name the
parts, and the middle comes last, so that a model that reads from left to right learns to write it
from what stands around it.  One regular expression, built for each row from the two places where its
text is cut, takes the three parts in a single match.  Its counted repeats are possessive, so that the
match runs through texts of any length without going back or nesting calls.

The cuts and the order of the parts follow from a hash of the row's key, so reruns agree.

Defined cases: a null text counts as empty; an empty text, one that holds a marker, and a part of all
texts that the caller chooses stay plain; a null key counts as an empty one; rows with the same key and
the same number of units are cut alike; an empty table gives an empty result.  Other columns of the
input pass through, whatever their names.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lines with their ends; the last one may lack it.
LINE = r"[^\n]*\n|[^\n]+"


@dataclass(frozen=True)
class Layout:
    """How texts are cut and put together.

    ``unit`` must match every text from end to end.  ``share`` per cent of all texts are reordered,
    and ``suffix_first`` per cent of those begin with their suffix.
    """

    unit: str = LINE
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    share: int = 100
    suffix_first: int = 50
    seed: int = 7


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that follow from ``key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)]


def _parts(markers: list[str]) -> str:
    """A pattern for a text of three marked parts."""
    return r"(?s)\A" + "".join(re.escape(marker) + "(.*)" for marker in markers)


def fill_in_middle(docs: DataFrame, text: str, key: str, layout: Layout = Layout()) -> DataFrame:
    """The column ``text`` of ``docs`` reordered: columns ``row`` (all of the input), ``n``, ``form`` and ``output``.

    ``n`` counts the text's units.  The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``.
    """
    first, second, chosen, order = _draws(F.col("key"), layout.seed)
    markers = layout.prefix, layout.suffix, layout.middle
    holds_marker = F.col("text").rlike("|".join(map(re.escape, markers)))
    form = (
        F.when((F.col("text") == "") | holds_marker | (chosen % 100 >= layout.share), "plain")
        .when(order % 100 < layout.suffix_first, "spm")
        .otherwise("psm")
    )
    unit = f"(?:{layout.unit})".replace("%", "%%")
    parts = rf"(?s)\A({unit}{{%d}}+)({unit}{{%d}}+)(.*)"
    prefix, suffix, middle = (re.sub(r"([\\$])", r"\\\1", marker) for marker in markers)
    in_order = F.when(F.col("form") == "psm", f"{prefix}$1{suffix}$3{middle}$2").otherwise(f"{suffix}$3{prefix}$1{middle}$2")
    # Each step is a projection of its own, so that Spark works out every value once.
    return (
        docs.select(F.struct("*").alias("row"), F.coalesce(text, F.lit("")).alias("text"), F.col(key).alias("key"))
        .select("row", "text", F.regexp_count("text", F.lit(layout.unit)).cast("long").alias("n"), form.alias("form"), first.alias("a"), second.alias("b"))
        .select("row", "text", "n", "form", (F.col("a") % (F.col("n") + 1)).alias("a"), (F.col("b") % (F.col("n") + 1)).alias("b"))
        .withColumn("pattern", F.format_string(parts, F.least("a", "b"), F.abs(F.col("a") - F.col("b"))))
        .withColumn("output", F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", F.col("pattern"), in_order)))
        .select("row", "n", "form", "output")
    )


def restored(output: Column, form: Column, layout: Layout = Layout()) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``.

    Markers occur nowhere else in a reordered text, so they divide it in one way only.
    """
    prefix, suffix, middle = layout.prefix, layout.suffix, layout.middle
    return (
        F.when(form == "psm", F.regexp_replace(output, _parts([prefix, suffix, middle]), "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, _parts([suffix, prefix, middle]), "$2$3$1"))
        .otherwise(output)
    )


def part_lengths(output: Column, form: Column, layout: Layout = Layout()) -> tuple[Column, Column]:
    """Characters in the prefix and in the middle of a reordered text; null for a plain one."""
    prefix, suffix, middle = (F.locate(marker, output) for marker in (layout.prefix, layout.suffix, layout.middle))
    after_prefix = F.when(form == "psm", suffix).when(form == "spm", middle)
    in_prefix = after_prefix - prefix - len(layout.prefix)
    in_middle = F.when(form != "plain", F.length(output) + 1 - middle - len(layout.middle))
    return in_prefix.cast("long"), in_middle.cast("long")
