"""Mix the sources of a corpus to target weights, measured in words.

Every document gets a hash-random key.  Within a source the documents are ordered by that key, and
the words before each one are a prefix sum; a source with a target of 1.3 times its size is taken
once whole and then up to 0.3 of its words in key order.  The prefix sums are distributed: words are
summed per source and key range first, then within the one range that holds the source's cut, in
finer and finer ranges, so that no task orders more than about a thousand rows of a source.

Defined cases: a null text has no words; documents without a source form a source of their own,
which comes last; repeated rows with one id share the words left at the cut; a document without
words is never taken, because it adds nothing to a mix measured in words; an empty table gives an
empty result.  Other columns of the input pass through, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareframe.llm.storage import save

WORD = r"[^\x20\x09-\x0D]+"
#: Leading bits of the key that tell ranges apart, from coarse to fine.
RANGE_BITS = (10, 20, 30)


def word_count(text: Column) -> Column:
    """Number of words in ``text``: runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """A join key for a source that tells a missing source from an empty name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("-"))


def _random_key(doc_id: Column) -> Column:
    """A hash of the id with 63 bits, so that it is never negative."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``source_key``, ``source_size``, ``target``.

    The sources, ordered by name, get the ``weights`` in turn and share ``share`` times all words.
    No target exceeds ``most`` times its source's size; the excess goes to the other sources by
    weight.  Sources fill up in the order of limit over weight, so one ordered pass over the
    sources (one row each) finds the level at which the rest stays below its limit.
    """
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    # "-" (no source) sorts before "=" (a name), but comes last here.
    rank = F.row_number().over(Window.orderBy(F.col("source_key") == "-", "source_key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    by_filling = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    before = by_filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_filling.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        totals.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", level)
        .withColumn("open", F.col("limit") / F.col("weight") > F.col("level"))
        .withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(everything))
        .select(
            "source_key",
            "source_size",
            F.when(F.col("open"), F.col("level") * F.col("weight")).otherwise(F.col("limit")).alias("target"),
        )
    )


def mixing_plan(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How to mix ``docs`` (``doc_id``, ``text``, ``source``): one row per source.

    ``epochs`` is how often the whole source is taken; beyond that, documents with a key before
    (``cut_key``, ``cut_id``) are taken once more, and the one at the cut for ``cut_words`` of its
    ``cut_size`` words.  The columns are null when no cut is needed.
    """
    sizes = save(
        docs.select(
            _source_key(F.col("source")).alias("source_key"),
            _random_key(F.col("doc_id")).alias("key"),
            F.col("doc_id").alias("id"),
            word_count(F.col("text")).alias("size"),
        ),
        "mix-sizes",
    )
    words = F.round("target").cast("long")
    plan = save(
        source_targets(sizes, weights, share, most)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0))
        .withColumn("rest", words - F.col("epochs") * F.col("source_size")),
        "mix-targets",
    )
    cut_range = plan.where("rest > 0").select("source_key", F.lit(0).cast("long").alias("range"), "rest")
    in_order = Window.partitionBy("source_key").orderBy("range")
    known = 0
    for bits in RANGE_BITS:
        inside = sizes.join(cut_range, "source_key").where(F.shiftright("key", 63 - known) == F.col("range"))
        before = F.sum("words").over(in_order) - F.col("words")
        cut_range = save(
            inside.groupBy("source_key", "rest", F.shiftright("key", 63 - bits).alias("range"))
            .agg(F.sum("size").alias("words"))
            .withColumn("before", before)
            .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))
            .select("source_key", "range", (F.col("rest") - F.col("before")).alias("rest")),
            "mix-cut-ranges",
        )
        known = bits
    by_key = Window.partitionBy("source_key").orderBy("key", "id")
    cut = (
        sizes.withColumn("range", F.shiftright("key", 63 - known))
        .join(cut_range, ["source_key", "range"])
        .groupBy("source_key", "key", "id", "rest")
        .agg(F.sum("size").alias("cut_size"))
        .withColumn("start", F.sum("cut_size").over(by_key) - F.col("cut_size"))
        .where((F.col("start") < F.col("rest")) & (F.col("rest") <= F.col("start") + F.col("cut_size")))
        .select(
            "source_key",
            F.col("key").alias("cut_key"),
            F.col("id").alias("cut_id"),
            "cut_size",
            (F.col("rest") - F.col("start")).alias("cut_words"),
        )
    )
    return save(plan.drop("rest").join(cut, "source_key", "left"), "mix-plan")


def words_taken(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``mix``: ``size``, ``source_size``, ``target``, ``taken``.

    ``taken`` counts the words that the mix takes from the document, repeats included.
    """
    key, doc_id = _random_key(F.col("doc.doc_id")), F.col("doc.doc_id")
    size = word_count(F.col("doc.text"))
    same_key = key == F.col("plan.cut_key")
    earlier = (key < F.col("plan.cut_key")) | (same_key & (doc_id < F.col("plan.cut_id")))
    at_cut = same_key & doc_id.eqNullSafe(F.col("plan.cut_id"))
    rows = docs.select(F.struct("*").alias("doc")).withColumn("size", size)
    extra = (
        F.when(at_cut, F.expr("plan.cut_words * size div plan.cut_size"))
        .when(earlier, F.col("size"))
        .otherwise(0)
    )
    plan = plan.select("source_key", F.struct("*").alias("plan"))
    return (
        rows.withColumn("source_key", _source_key(F.col("doc.source")))
        .join(plan, "source_key")
        .select(
            "doc",
            F.struct(
                "size",
                F.col("plan.source_size").alias("source_size"),
                F.col("plan.target").alias("target"),
                (F.col("plan.epochs") * F.col("size") + extra).cast("long").alias("taken"),
            ).alias("mix"),
        )
    )


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``.

    The one document at a source's cut comes with its text up to the last word taken.
    """
    size, taken = F.col("mix.size"), F.col("mix.taken")
    copies = words_taken(docs, plan).where(taken > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(taken / size))))
    words = F.least(size, taken - (F.col("copy") - 1) * size).cast("int")
    # Splitting at the end of each word keeps the white space, so the pieces join to the same text.
    pieces = F.split(F.col("doc.text"), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(words < size, F.array_join(F.slice(pieces, 1, words), "")).otherwise(F.col("doc.text"))
    columns = {c: F.col(f"doc.`{c}`") for c in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return copies.select(*[v.alias(c) for c, v in columns.items()])
