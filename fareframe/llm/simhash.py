"""Near-duplicate texts by SimHash fingerprints within a few bits of each other.

A fingerprint has 64 bits, each set when it is set in over half the hashes of the text's shingles.
Close fingerprints are found at anchors: the code words of a perfect covering code, the Hamming
code over the first 63 bits, of which every fingerprint has one within a single bit.  Two
fingerprints at most ``bits`` apart have a point midway, and its anchor is within the covering
radius plus half of ``bits`` of both.  So each fingerprint is sent to the anchors of all points
within half of ``bits``, 32 anchors for two bits, and is compared with the others there.

An anchor can only be near a few thousand different fingerprints, however many texts share them, and
it passes on one link per fingerprint to a tree instead of all close pairs.  Equal texts are one
fingerprint before any of this.

Defined cases: a null text is an empty one; a text with fewer words than a shingle is one shingle,
and one without words has fingerprint zero; repeated ids are documents like others; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareframe.llm.components import connected_components
from fareframe.llm.storage import save

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
CODE_BITS = 63
#: Shingle hashes whose bits are counted at once.
COUNTED = 1 << 17


def shingle_hashes(text: str, shingle: int) -> np.ndarray:
    """XXH64 of every ``shingle`` words in a row, repeats included, words joined by one space."""
    words = WORD.findall(text.encode().lower())
    if not words:
        return np.empty(0, np.uint64)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    first, last = starts[: max(1, len(words) - shingle + 1)].tolist(), ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(line[a:b], SEED) for a, b in zip(first, last)), np.uint64, len(first))


def simhash(text: str, shingle: int) -> int:
    """The 64-bit fingerprint of ``text``."""
    hashes = shingle_hashes(text, shingle)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED):
        part = hashes[at : at + COUNTED].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of each row of ``docs``."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.array([simhash(text, shingle) for text in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.select("doc_id", fingerprint(F.coalesce("text", F.lit(""))).alias("fingerprint"))


def anchors(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors to which fingerprints go: row numbers in ``values`` and anchors, each pair once.

    The code word nearest to a point differs from it in the bit whose number, counted from 1, is the
    exclusive or of the numbers of all set bits, or in none if that is 0.
    """
    number = np.arange(1, CODE_BITS + 1, dtype=np.uint8)
    bit = np.concatenate([[0], 1 << np.arange(CODE_BITS, dtype=np.uint64)]).astype(np.uint64)
    is_set = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    error = np.bitwise_xor.reduce(is_set[:, :CODE_BITS] * number, axis=1)
    word = values & np.uint64((1 << CODE_BITS) - 1)
    found = []
    for distance in range((bits + 1) // 2 + 1):
        for flipped in combinations(range(1, CODE_BITS + 1), distance):
            change, shift = np.uint64(0), 0
            for position in flipped:
                change, shift = change ^ bit[position], shift ^ position
            found.append(word ^ change ^ bit[error ^ np.uint8(shift)])
    table = np.sort(np.stack(found, axis=1), axis=1)
    new = np.ones(table.shape, bool)
    new[:, 1:] = table[:, 1:] != table[:, :-1]
    return np.nonzero(new)[0], table[new]


def links_at_anchor(values: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """A tree of links over each group of ``values`` that hangs together by steps of ``bits`` at most."""
    links, left = [], values
    while len(left) > 1:
        root, reached, left = left[0], left[:1], left[1:]
        while len(reached) and len(left):
            near = np.zeros(len(left), bool)
            for value in reached:
                near |= np.bitwise_count(left ^ value) <= bits
            reached, left = left[near], left[~near]
            links += [(root, value) for value in reached]
    return links


def close_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints of ``prints`` at most ``bits`` apart."""

    def to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for at in range(0, len(values), 4096):
                part = values[at : at + 4096]
                rows, found = anchors(part, bits)
                yield pd.DataFrame({"anchor": found.view(np.int64), "fingerprint": part[rows].view(np.int64)})

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.empty((0, 2), np.int64)  # the rows of the last anchor, which may go on in the next batch
        for batch in batches:
            rows = np.concatenate([held, batch[["anchor", "fingerprint"]].to_numpy(np.int64)])
            starts = np.concatenate([[0], np.nonzero(np.diff(rows[:, 0]))[0] + 1])
            held = rows[starts[-1] :]
            yield links_of(rows, starts[:-1], starts[1:])
        yield links_of(held, np.array([0]), np.array([len(held)]))

    def links_of(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
        several = ends - starts > 1
        links = [
            link
            for a, b in zip(starts[several].tolist(), ends[several].tolist())
            for link in links_at_anchor(rows[a:b, 1].view(np.uint64), bits)
        ]
        return pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return (
        prints.mapInPandas(to_anchors, "anchor long, fingerprint long")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "fingerprint")
        .mapInPandas(compared, "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each row of ``docs``.

    Documents are linked when their fingerprints differ in ``bits`` bits at most;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own included.
    """
    prints = save(fingerprints(docs, shingle), "fingerprints")
    distinct = save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(close_links(distinct.select("fingerprint"), bits))
    linked = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    first = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    components = save(linked.join(first, "component").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, one row with the smallest id.

    Rows are told apart by a number of their own, so ids may repeat or be null; a null id comes last.
    """
    rows = save(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    key = F.struct(F.col("doc.doc_id").isNull().alias("without_id"), F.col("doc.doc_id").alias("id"), "row")
    groups = near_duplicates(rows.select(key.alias("doc_id"), "doc.text"), shingle, bits)
    dropped = groups.where("doc_id.row <> component_id.row").select("doc_id.row")
    return rows.join(save(dropped, "near-duplicates"), "row", "left_anti").select("doc.*")
