"""Fingerprint documents by the words that follow common words, and compare the fingerprints.

Running text is full of common words such as "the" or "und", while menus and listings are not.  Each
common word is an anchor: the chain of the next content words after it, common ones skipped, is a
spot signature.  A document's fingerprint is the set of its signatures, and two documents are as
alike as their sets overlap (Jaccard).  Only given pairs are compared; there is no search for all
close pairs.

Everything runs as Spark expressions.

Defined cases: a null text is an empty one; a text with few anchors for its words, such as
a list, or with under four different signatures takes every word as one; the fingerprint of a text without two words is that of its words, and empty without words; equal
fingerprints are alike by 1, empty ones too; rows that repeat an id are each compared with one text of
the following id, the first in order; a row without an id is followed by an empty text; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareframe.llm.storage import save

#: Common words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el lo los las no para por se su y"
)
ANCHOR = "|"
#: With fewer different signatures, or a smaller share of anchors among its words, a text takes every word as one.
LEAST_SIGNATURES, LEAST_SHARE = 4, 0.1


def any_common_word() -> str:
    """A pattern for the common words, grouped by first letter, which most other words fail at."""
    groups = groupby(sorted(COMMON_WORDS.split()), key=lambda word: word[0])
    return "|".join(f"{first}(?:{'|'.join(word[1:] for word in words)})" for first, words in groups)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def signatures(text: Column, chain: int = 2) -> Column:
    """The sorted set of spot signatures of ``text``, as 32-bit hashes."""
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    marked = F.regexp_replace(words, f" (?:{any_common_word()})(?= )", f" {ANCHOR}")
    # A word and the common words that a chain skips before it; possessive, so that nothing is tried twice.
    word = r"(?: \|)*+ [^| ]++"

    def chains(line: Column) -> Column:
        spots = F.regexp_extract_all(line, F.lit(rf"\|(?=({word * chain}) )"), F.lit(1))
        every = F.regexp_extract_all(line, F.lit(rf"(?=({word * chain}) )"), F.lit(1))
        single = F.filter(F.split(line, " "), lambda part: part != "")
        words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) - 1

        def enough(found: Column) -> Column:
            return (F.size(found) >= words * LEAST_SHARE) & (F.size(F.array_distinct(found)) >= LEAST_SIGNATURES)

        return once(spots, lambda s: F.when(enough(s), s).otherwise(once(every, lambda e: F.when(F.size(e) > 0, e).otherwise(single))))

    return F.array_sort(
        F.array_distinct(F.transform(once(marked, chains), lambda c: F.hash(F.replace(c, F.lit(" |"), F.lit("")))))
    )


def as_text(found: Column) -> Column:
    """A set of signatures as text: eight hexadecimal digits each."""
    digits = F.transform(found, lambda s: F.lpad(F.hex(s.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity of two sets of signatures."""
    shared = F.size(F.array_intersect(one, other))
    return (
        F.when(one == other, 1.0)
        .when((F.size(one) == 0) | (F.size(other) == 0), 0.0)
        .otherwise(shared / (F.size(one) + F.size(other) - shared))
    )


def following_ids(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``, the next smaller id; the largest one follows the smallest.

    The ids are dealt into ranges; only the first id of each range is ordered in one place.
    """
    ids = docs.select("doc_id").dropna().distinct()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = save(ids.repartitionByRange(parts, F.desc("doc_id")).withColumn("part", F.spark_partition_id()), "id-ranges")
    over_parts = Window.orderBy("part")
    firsts = ranged.groupBy("part").agg(F.max("doc_id").alias("first"))
    firsts = firsts.select(
        "part",
        F.coalesce(F.lead("first").over(over_parts), F.max("first").over(Window.partitionBy())).alias("next_first"),
    )
    in_part = Window.partitionBy("part").orderBy(F.desc("doc_id"))
    return (
        ranged.withColumn("next_id", F.lead("doc_id").over(in_part))
        .join(firsts, "part")
        .select("doc_id", F.coalesce("next_id", "next_first").alias("next_id"))
    )


def compare_with_edits(docs: DataFrame, following: DataFrame) -> DataFrame:
    """Fingerprint each text and one edited to end like the document that follows it.

    The edited text has the last half of the text replaced by as much of the start of the following
    one.  ``following`` has ``doc_id`` and ``next_id``.  Each text moves once, to its id, and from
    there sends on only the part and the signatures that the document before it needs.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    halves = texts.groupBy("doc_id").agg(F.max(half).alias("half"))
    wanted = save(following.join(halves, "doc_id").select(F.col("next_id"), F.col("doc_id").alias("for_id"), "half"), "wanted-parts")
    sent = texts.join(wanted, texts["doc_id"] == wanted["next_id"]).select(
        "for_id",
        F.substring("text", F.lit(1), F.col("half")).alias("next_start"),
        signatures(F.col("text")).alias("next_signatures"),
    )
    sent = sent.groupBy("for_id").agg(F.min(F.struct("next_start", "next_signatures")).alias("next")).select("for_id", "next.*")
    kept, added = F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_start", F.lit(1), half)
    edited = F.concat(kept, F.coalesce(added, F.lit("")))
    # Rows without an id are added apart from the join, so that it can share the texts already sorted by id.
    paired = texts.join(sent, texts["doc_id"] == sent["for_id"]).drop("for_id")
    return (
        paired.unionByName(texts.where("doc_id is null"), allowMissingColumns=True)
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            edited.alias("edited"),
            signatures(F.col("text")).alias("own"),
            F.coalesce("next_signatures", F.array().cast("array<int>")).alias("next_signatures"),
        )
        .withColumn("edited_signatures", signatures(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            as_text(F.col("own")).alias("fingerprint"),
            as_text(F.col("edited_signatures")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("edited_signatures")).alias("near_edited"),
            likeness(F.col("own"), F.col("next_signatures")).alias("near_next"),
        )
    )
