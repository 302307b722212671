"""The dataset manifest against a plain tree of digests.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from fareframe.llm import merkle

SCHEMA = "doc_id long, source string, text string, proof string, tree int"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """The root, and for each leaf the digests beside its way up."""
    ways = [[] for _ in leaves]
    under = [[n] for n in range(len(leaves))]
    while len(leaves) > 1:
        runs = [leaves[n : n + 3] for n in range(0, len(leaves), 3)]
        for at, members in enumerate(under):
            for leaf in members:
                ways[leaf] += [other for n, other in enumerate(runs[at // 3]) if n != at % 3]
        under = [sum(under[n : n + 3], []) for n in range(0, len(under), 3)]
        leaves = [digest(*run) for run in runs]
    return leaves[0], ways


def plain_manifest(rows):
    """Leaf, subroot, root and proof digest of every row, sorted."""
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(field, row[:3]))))
    sources = sorted(by_source, key=lambda name: (name is not None, (name or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(by_source[name])]) for name in sources]
    root, upper = plain_tree([subroot for subroot, _ in trees])
    found = []
    for name, (subroot, ways), onward in zip(sources, trees, upper):
        for (*_, leaf), way in zip(sorted(by_source[name]), ways):
            found.append((leaf, subroot, root, digest(*way, *onward)))
    return sorted(found)


def built(df, levels):
    leaf = merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    return merkle.manifest(df.withColumn("leaf", leaf), "source", "doc_id", "leaf", levels)


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_matches_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "é": 10, "hot": 95, "z": 28}
    rows = [(n * 7 % 101, source, f"text {n}", "x", 1) for source, size in sizes.items() for n in range(size)]
    rows += [(5, "b", "again", None, None)] * 4 + [(None, "b", None, None, None), (6, "", "", None, None)]
    found = built(spark.createDataFrame(rows, SCHEMA).repartition(5), levels).select(
        "row.leaf", "subroot", "root", merkle.proof_digest(F.col("proof")), merkle.proven_root(F.col("row.leaf"), F.col("proof"))
    ).collect()
    assert sorted(tuple(row)[:4] for row in found) == plain_manifest(rows)
    assert all(row[4] == row["root"] for row in found)


def test_changed_row_is_disproved(spark):
    rows = spark.createDataFrame([(n, "a", f"line\n{n}", None, None) for n in range(20)], SCHEMA)
    changed = merkle.row_digest(F.col("row.doc_id"), F.col("row.source"), F.replace(F.col("row.text"), F.lit("\n"), F.lit("")))
    assert built(rows, 2).where(merkle.proven_root(changed, F.col("proof")) == F.col("root")).isEmpty()


def test_small_tables(spark):
    one = built(spark.createDataFrame([(1, None, None, None, None)], SCHEMA), 8).first()
    assert one["subroot"] == one["root"] == one["row"]["leaf"] and one["proof"] == []
    assert built(spark.createDataFrame([], SCHEMA), 8).count() == 0
