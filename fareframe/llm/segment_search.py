"""Exact search for the vectors with the highest inner product, ruled out coarse to fine.

Vectors are cut into segments, and each segment is summed up by its mean and standard deviation.
The distance of two vectors is at least that of these summaries, so with the vectors' lengths they
give an upper bound of the inner product: loose with one segment, closer with more.  A candidate whose
bound falls below a query's best scores so far is dropped before its product is computed.

Queries and candidates are dealt into blocks of bounded size, and each pair of blocks is one task's
work, which passes on the best scores of each query alone.

Defined cases: null vectors and those holding nulls, NaN or infinities take no part; shorter vectors
count as filled up with zeros; repeated ids are candidates each, and never match a query of their own
id; repeated queries are answered each; ties go to the smaller id; with fewer candidates than asked for, all are returned; an empty table
gives an empty result.  Products are exact while they stay below 2^53.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareframe.llm.storage import save

SEGMENTS = (1, 4, 16)
QUERIES_PER_BLOCK = 4_096
CANDIDATES_PER_BLOCK = 8_192


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or null unless all are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def summaries(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, weighted so that products bound those of the rows."""
    parts = np.array_split(rows, min(segments, rows.shape[1]), axis=1)
    return np.stack(
        [math.sqrt(part.shape[1]) * value for part in parts for value in (part.mean(axis=1), part.std(axis=1))], axis=1
    )


def best_of_block(ids: np.ndarray, queries: np.ndarray, others: np.ndarray, rows: np.ndarray, k: int) -> tuple:
    """The ``k`` best candidates of each query: query numbers, candidate ids, scores."""
    levels = [(summaries(queries, n), summaries(rows, n)) for n in SEGMENTS]
    lowest = np.full(len(queries), -np.inf)
    best = np.empty((3, 0))
    start, end = 0, 64
    while start < len(rows):
        left = np.arange(start, min(end, len(rows)))
        for of_queries, of_rows in levels:
            bound = of_queries @ of_rows[left].T
            left = left[(bound * (1 + 1e-9 * np.sign(bound)) + 1e-3 >= lowest[:, None]).any(axis=0)]
        scores = queries @ rows[left].T
        query, at = np.nonzero((scores >= lowest[:, None]) & (ids[:, None] != others[left]))
        found = np.concatenate([best, [query, left[at], scores[query, at]]], axis=1)
        found = found[:, np.lexsort((others[found[1].astype(int)], -found[2], found[0]))]
        first = np.searchsorted(found[0], np.arange(len(queries)))
        rank = np.arange(found.shape[1]) - first[found[0].astype(int)]
        best = found[:, rank < k]
        full = found[:, rank == k - 1]
        lowest[full[0].astype(int)] = full[2]
        start, end = end, 2 * end
    return best[0].astype(int), others[best[1].astype(int)], best[2].astype(np.int64)


def search(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` best matches of each query among all other rows of ``vectors`` (``vec_id``, ``vector``).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    rows = save(
        vectors.where(F.col("vector").isNotNull()).select(
            "vec_id", "vector", is_query.alias("is_query"), F.monotonically_increasing_id().alias("row")
        ),
        "vectors",
    )
    number, queries, width = rows.agg(F.count("*"), F.count_if("is_query"), F.greatest(F.max(F.size("vector")), F.lit(1))).first()
    blocks = {
        "query_block": max(1, math.ceil(queries / QUERIES_PER_BLOCK)),
        "block": max(1, math.ceil(number / CANDIDATES_PER_BLOCK)),
    }

    def dealt(frame: DataFrame, by: str, to_all: str) -> DataFrame:
        return frame.select(
            # New names for both sides, as Spark mixes up the columns of a table that is grouped with itself.
            *[F.col(name).alias(name) for name in ("vec_id", "vector", "row")],
            F.pmod(F.xxhash64("row"), F.lit(blocks[by])).alias(by),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[to_all] - 1).cast("long"))).alias(to_all),
        )

    def best(asked: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or candidates.empty:
            return pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids = asked["vec_id"].to_numpy()
        query, found, scores = best_of_block(
            ids, matrix(asked["vector"], width), candidates["vec_id"].to_numpy(), matrix(candidates["vector"], width), k
        )
        return pd.DataFrame({"row": asked["row"].to_numpy()[query], "query_id": ids[query], "vec_id": found, "score": scores})

    keys = ["query_block", "block"]
    by_block = (
        dealt(rows.where("is_query"), "query_block", "block")
        .groupBy(*keys)
        .cogroup(dealt(rows, "block", "query_block").groupBy(*keys))
        .applyInPandas(best, "row long, query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = by_block.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
