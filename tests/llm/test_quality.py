"""The quality classifier on labels that it has not seen, and on odd tables.  The hand-made texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fareframe.llm import quality, queries
from fareframe.sources.files import read_table_file


def test_labels_held_out_from_learning_are_found(spark, sf001):
    labels = read_table_file(spark, sf001, "labels").where("quality is not null").select("doc_id", "quality")
    rows = queries.quality_scores(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    good = rows["quality"] == 1
    assert len(rows) > 100 and ((rows["predicted"] == 1) == good).mean() > 0.9
    assert rows["score"].rank()[good].mean() - rows["score"].rank()[~good].mean() > 0.4 * len(rows)


def texts(letters, number):
    draw = random.Random(letters)
    return [" ".join("".join(draw.choices(letters, k=5)) for _ in range(60)) for _ in range(number)]


def test_odd_texts(spark):
    model = quality.train(texts("abcdé", 60), texts("uvwxyz", 60), good_share=0.5)
    like_good, like_bad = texts("uvwxyz", 61)[-1], texts("abcdé", 61)[-1]
    docs = spark.createDataFrame([(t,) for t in [None, "", like_good, like_good, like_bad, like_bad * 3_000, "\x00"]], "text string")
    none, empty, good, again, bad, long, _ = (row[0] for row in docs.coalesce(1).select(quality.quality(F.col("text"), model)).collect())
    assert none == empty and good == again > 0.9 and bad < 0.1 and long < 0.1
    assert docs.limit(0).select(quality.quality(F.col("text"), model)).count() == 0


def test_labels_of_one_kind(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "y"), (None, "c", "z")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, None), (None, 0)], "doc_id long, quality int")
    share = docs.select(quality.quality(F.col("text"), quality.fit(docs, labels))).distinct().collect()
    assert len(share) == 1 and abs(share[0][0] - 2 / 3) < 1e-6
    assert quality.fit(docs, labels.limit(0)).offset == 0
