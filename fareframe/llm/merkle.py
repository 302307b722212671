"""A manifest of a dataset as a tree of digests, with a proof for every row.

Each row is a leaf.  The leaves of one group, in order, are hashed in runs of three until one node is
left, the group's root; the roots of all groups, in order, lead to the dataset's root in the same way.
A row's proof names, level by level, the digests beside its own, so whoever holds the dataset's root can
check a single row without the others.

The tree is built by time-forward processing.  Nodes are labelled so that parents come after their
children, and a priority queue ordered by label carries each digest to the parent.  The queue reaches
beyond a task's memory: Spark sorts the nodes by label into blocks of some thousand neighbours, a task
takes a block up to its top, and the tops wait on shared storage as the nodes of the next round.  Then
the sweep runs in reverse and hands each node the rest of its proof, block by block, down to the rows.
So the rounds grow with the logarithm of the rows, and a large group is only more blocks.

Defined cases: a missing group comes first and is told from an empty name; missing order keys come
first; rows that tie are ordered by digest, so repeated rows are leaves of their own that may stand for
each other; a lone row is its group's root; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareframe.llm.storage import save

#: Children of a node.
RUN = 3
#: Levels that a task climbs at once, and the nodes that it then starts from.
LEVELS = 8
#: In a proof's level, the place of the digest that is being checked.
OWN = "*"


def row_digest(*columns: Column) -> Column:
    """Digest of a row: of every column ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [column.cast("string") for column in columns]
    marked = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*marked), 256)


def proof_digest(proof: Column) -> Column:
    """Digest of all digests that ``proof`` names, from the row's level to the root's."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit("")), 256)


def proven_root(leaf: Column, proof: Column) -> Column:
    """The dataset's root as it follows from ``leaf`` and ``proof``; any other root disproves the row."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.replace(level, F.lit(OWN), digest), 256))


def parents_of(nodes: int, in_tree: int, levels: int) -> list[int]:
    """The label of each node's parent in a block of ``nodes``; the top has none.

    Nodes are labelled level by level.  ``in_tree`` nodes lie beside each other in the whole tree: where
    they fit into one block, the top is the tree's; otherwise every block climbs all its levels.
    """
    parents, start = [], 0
    for _ in range(levels):
        if in_tree == 1:
            break
        parents += [start + nodes + place // RUN for place in range(nodes)]
        start, nodes, in_tree = start + nodes, -(-nodes // RUN), -(-in_tree // RUN)
    return parents


def digests_upward(leaves: list[str], parents: list[int]) -> list[str]:
    """Digests of all nodes of a block by label, given those of its lowest level."""
    digests = list(leaves)
    queue = [(parent, label, leaves[label]) for label, parent in enumerate(parents[: len(leaves)])]  # sorted, so a heap
    while queue:
        children, parent = [], queue[0][0]
        while queue and queue[0][0] == parent:
            children.append(heappop(queue)[2])
        digests.append(sha256("".join(children).encode()).hexdigest())
        if parent < len(parents):
            heappush(queue, (parents[parent], parent, digests[parent]))
    return digests


def proofs_downward(digests: list[str], parents: list[int], above: list[str]) -> list[list[str]]:
    """Proofs of all nodes of a block by label, given ``above``, the proof of its top."""
    children: dict[int, list[int]] = {}
    for label, parent in enumerate(parents):
        children.setdefault(parent, []).append(label)
    proofs = [above] * len(digests)
    for label in reversed(range(len(parents))):
        run = [OWN if child == label else digests[child] for child in children[parents[label]]]
        proofs[label] = ["".join(run), *proofs[parents[label]]]
    return proofs


def by_block(nodes: DataFrame, sweep: Callable[[pa.Table], pa.Table], schema: T.StructType) -> DataFrame:
    """What ``sweep`` makes of each block of ``nodes``, whose rows it gets sorted by ``place``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            start = 0
            for key, same in groupby(zip(batch["tree"].to_pylist(), batch["block"].to_pylist())):
                if held and key != last:
                    yield from sweep(pa.Table.from_batches(held)).to_batches()
                    held = []
                rows = sum(1 for _ in same)
                held.append(batch.slice(start, rows))
                start, last = start + rows, key
        if held:
            yield from sweep(pa.Table.from_batches(held)).to_batches()

    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").mapInArrow(blocks, schema)


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in the order of their ``tree``, from 0, and the tree's ``size``.

    Spark sorts the rows into ranges; their counts tell where each range starts.  Rows that tie in every
    column of ``order`` may fall into different ranges.
    """
    by = ["tree", *order, "nth"]
    ranged = rows.withColumn("nth", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by)
    ranged = save(ranged.drop("nth").withColumn("at", F.monotonically_increasing_id()), "manifest-rows")
    part = F.shiftright("at", 33)
    in_tree = Window.partitionBy("tree")
    parts = (
        ranged.groupBy("tree", part.alias("part"))
        .agg(F.count("*").alias("rows"), F.min("at").alias("first"))
        .select(
            F.col("tree").alias("of_tree"),
            "part",
            (F.sum("rows").over(in_tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
            F.sum("rows").over(in_tree).alias("size"),
        )
    )
    same = (part == F.col("part")) & F.col("tree").eqNullSafe(F.col("of_tree"))
    return ranged.join(parts, same).withColumn("place", F.col("at") + F.col("shift")).drop("of_tree", "part", "shift", "at")


def climbed(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` (``tree``, ``place``, ``size``, ``digest``), then the tops of their blocks, up to one for each tree."""
    block = F.floor(F.col("place") / RUN**levels)

    def top(nodes: pa.Table) -> pa.Table:
        size = nodes["size"][0].as_py()
        digests = digests_upward(nodes["digest"].to_pylist(), parents_of(len(nodes), size, levels))
        columns = {"tree": nodes["tree"][:1], "place": nodes["block"][:1], "size": [-(-size // RUN**levels)], "digest": digests[-1:]}
        return pa.table(columns)

    rounds = [nodes.withColumn("block", block)]
    schema = nodes.select("tree", "place", "size", "digest").schema
    while len(rounds) == 1 or not rounds[-1].where("size > 1").isEmpty():
        rounds.append(save(by_block(rounds[-1].select(*schema.names, "block"), top, schema), "manifest-tops").withColumn("block", block))
    return rounds


def with_proofs(rounds: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The column ``row`` of the lowest nodes, with their tree's ``subroot`` and their ``proof``.

    ``above`` has the proof and the subroot of each ``tree`` as a whole.
    """

    def proven(rows: pa.Table) -> pa.Table:
        # The first row is the block's top as the round above left it.
        nodes = rows.slice(1)
        parents = parents_of(len(nodes), nodes["size"][0].as_py(), levels)
        digests = digests_upward(nodes["digest"].to_pylist(), parents)
        proofs = proofs_downward(digests, parents, rows["proof"][0].as_py())[: len(nodes)]
        subroots = pa.array(rows["subroot"][:1].to_pylist() * len(nodes), pa.string())
        kept = nodes.select([name for name in ("tree", "place", "row") if name in nodes.column_names])
        return kept.append_column("subroot", subroots).append_column("proof", pa.array(proofs, pa.list_(pa.string())))

    above = above.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(rounds[:-1]):
        tops = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "subroot", "proof")
        kept = nodes.select("tree", "place", *[name for name in nodes.columns if name == "row"]).schema
        schema = T.StructType([*kept, *above.select("subroot", "proof").schema])
        above = by_block(tops.unionByName(nodes, allowMissingColumns=True), proven, schema)
        if "row" not in nodes.columns:
            above = save(above, "manifest-proofs")
    return above.drop("tree", "place")


def manifest(rows: DataFrame, group: str, order: str, leaf: str, levels: int = LEVELS) -> DataFrame:
    """A proof for each of ``rows``: columns ``row`` (all columns of the input), ``subroot``, ``root``, ``proof``.

    ``leaf`` names the column of row digests, ``group`` and ``order`` those that arrange them.  A proof
    has a text for each level, with ``*`` for the digest that is checked.  All of ``rows`` travels with
    the digests, so leave long texts out.
    """
    # Sorting into ranges looks at the rows twice, so their digests are worked out and stored before.
    leaves = save(rows, "manifest-leaves").select(
        F.col(group).cast("string").alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct("*").alias("row")
    )
    rounds = climbed(placed(leaves, "key", "digest").drop("key"), levels)
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.struct("tree", "digest").alias("row"), F.col("tree").alias("name"), "digest")
    upper = climbed(placed(subroots, "name").drop("name"), levels)
    root = upper[-1].select("digest").first()
    whole = upper[-1].select("tree", F.lit(None).cast("string").alias("subroot"), F.array().cast("array<string>").alias("proof"))
    above = save(with_proofs(upper, whole, levels), "manifest-groups")
    above = above.select("row.tree", F.col("row.digest").alias("subroot"), "proof")
    return with_proofs(rounds, above, levels).withColumn("root", F.lit(root["digest"] if root else None).cast("string"))
