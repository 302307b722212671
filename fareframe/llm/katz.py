"""Log-probabilities of texts under a Katz backoff model over words.

The model holds counts of words and of all runs of two and three words, discounted by Good and Turing's
estimate.  After a context of two words, a run that was seen has its discounted share; any other word
has its probability after the last word alone times the context's backoff weight, and that backs off
to the word by itself in the same way.  The weights hand out exactly what the seen runs leave, so the
probabilities after every context sum to 1.  Words never seen in training are one event, which gets
what the discounted words leave.

Words are numbered by how often they occur, so that runs are made of small numbers.  Texts are turned
into blocks of some hundred thousand words.  A block sends each of its distinct runs once to the part of
the model that the run's last two words name; such a part holds the counts of its runs and their backoff weights as contexts.
No part depends on one word or one context alone, so common words are spread over all parts.

The texts that a model learns from hold only runs that it has counted.  Their scores need no backoff weights,
so ``train_and_score`` takes them from the counting itself; ``score`` looks up the runs of any other texts.

Defined cases: a null or empty text is the end token alone; repeated rows count as documents of
their own in training and are scored each; rows without an id are scored; without training documents every
token is unknown, with probability 1; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from fareframe.llm.storage import save, saved

#: What ends a text, in place of a word's hash.
END = 1
#: Number of the start of a text as a context; words are numbered from 1.
START = 0
#: In place of the word before ``START``.
NOTHING = -1
#: Number of words that the model does not know.
UNKNOWN = -2
#: Counts above this are reliable and not discounted.
RELIABLE = 5
#: Characters of text that are counted or scored at once.
BLOCK = 4_000_000
#: Texts are scored in up to so many portions, so that the runs of only one lie on disk at a time; a few texts in fewer.
PORTIONS = 4
#: In place of a block's number, for the model's own rows.
MODEL = -1

CELL = "bucket long, first binary, second binary, sizes binary, before binary, times binary"


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit number for each pair of numbers."""
    first, second = first.astype(np.int64).view(np.uint64), second.astype(np.int64).view(np.uint64)
    mixed = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def packed(numbers: np.ndarray) -> bytes:
    """``numbers`` compressed, in as many bytes each as their range needs, highest bytes apart as those are mostly alike."""
    whole = numbers.view(np.int32).astype(np.int64) if numbers.itemsize == 4 else numbers.view(np.int64)
    least = whole.min() if len(whole) else np.int64(0)
    above = whole - least
    size = (int(above.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
    planes = [above.view(np.uint8)[n::8].tobytes() for n in range(size)]
    return zstandard.compress(b"".join([np.array([len(whole), size, least]).tobytes(), *planes]), 1)


def unpacked(cells: pd.Series, kind: type = np.int64) -> np.ndarray:
    """The numbers in all ``cells``, as ``packed`` made them."""
    parts = [np.empty(0, np.int64)]
    for cell in cells:
        data = zstandard.decompress(cell)
        length, size, least = np.frombuffer(data, np.int64, 3)
        part = np.zeros(length, np.int64)
        for n, plane in enumerate(np.frombuffer(data, np.uint8, length * size, 24).reshape(size, length)):
            part.view(np.uint8)[n::8] = plane
        parts.append(part + least)
    numbers = np.concatenate(parts)
    return numbers.astype(np.int32).view(kind) if np.dtype(kind).itemsize == 4 else numbers.view(kind)


def in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of about ``BLOCK`` characters at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids.append(doc_id)
            texts.append(text)
            size += len(text) + 1
            if size >= BLOCK:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def blocks(texts: DataFrame) -> DataFrame:
    """``texts`` (``doc_id``, ``text``) as blocks of tokens: words with A to Z in lower case, then one end for each text.

    A block has its texts' ids and ``lengths`` in tokens, the sorted hashes of its different ``words`` with the
    ``times`` that each occurs, and the ``tokens`` as positions among them.
    """

    def of_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, texts in in_blocks(batches):
            # With a space after each text, an empty word is left at its end and nowhere else.
            spaced = pa.array([text + " " for text in texts], pa.large_string())
            split = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.ascii_lower(spaced)))
            tokens = split.flatten().dictionary_encode()
            words = tokens.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
            hashes = np.array([xxhash.xxh64_intdigest(word) if word else END for word in words], np.uint64)
            # Two words of one hash are one word.
            hashes, place = np.unique(hashes, return_inverse=True)
            at = place[tokens.indices.to_numpy()]
            yield pd.DataFrame(
                {
                    "doc_ids": [ids],
                    "lengths": [packed(pc.list_value_length(split).to_numpy().astype(np.int64))],
                    "words": [hashes.view(np.int64)],
                    "times": [np.bincount(at)],
                    "tokens": [packed(at)],
                }
            )

    # As text, ids stay whole beside missing ones.
    texts = texts.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    made = texts.mapInPandas(of_texts, "doc_ids array<string>, lengths binary, words array<long>, times array<long>, tokens binary")
    return made.withColumn("block", F.monotonically_increasing_id())


def values(known: np.ndarray, asked: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """What each of ``columns`` has for the keys ``asked``, and 0 where the sorted keys ``known`` lack them."""
    if not len(known):
        return [np.zeros(len(asked), column.dtype) for column in columns]
    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    found = known[at] == asked
    return [np.where(found, column[at], column.dtype.type(0)) for column in columns]


def numbered(found: DataFrame, words: DataFrame, buckets: int) -> DataFrame:
    """Blocks with the ``number``, the count ``seen`` and the backoff ``weight`` of their different words.

    Words that ``words`` lacks have the number ``UNKNOWN`` and were seen 0 times.  A block asks for each of its words once.
    """

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, hashes in zip(batch["block"], batch["words"]):
                hashes = np.array(hashes, np.int64).view(np.uint64)
                rows = [(block, bucket, packed(hashes[a:b])) for bucket, a, b in bucket_ends(hashes, buckets)]
                yield pd.DataFrame(rows, columns=["block", "bucket", "words"])

    def known(questions: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        hashes = words["word"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(hashes)
        kinds = {"number": np.int64, "seen": np.int64, "weight": np.float32}
        columns = [words[name].to_numpy(kind)[order] for name, kind in kinds.items()]
        rows = []
        for _, row in questions.iterrows():
            number, seen, weight = values(hashes[order], unpacked([row["words"]], np.uint64), *columns)
            rows.append((row["block"], row["bucket"], *map(packed, (np.where(seen > 0, number, UNKNOWN), seen, weight))))
        return pd.DataFrame(rows, columns=["block", "bucket", *kinds])

    def joined(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("bucket")
        number, seen, weight = (unpacked(answers[name], kind) for name, kind in (("number", np.int64), ("seen", np.int64), ("weight", np.float32)))
        return block.assign(number=[packed(number)], seen=[packed(seen)], weight=[packed(weight)])

    high = F.shiftrightunsigned("word", 32) * F.lit(buckets)
    words = words.withColumn("bucket", F.shiftright(high, 32)).repartition(buckets, "bucket")
    questions = found.select("block", "words").mapInPandas(asked, "block long, bucket long, words binary")
    answers = (
        questions.repartition(buckets, "bucket")
        .groupBy("bucket")
        .cogroup(words.groupBy("bucket"))
        .applyInPandas(known, "block long, bucket long, number binary, seen binary, weight binary")
    )
    result = "block long, doc_ids array<string>, lengths binary, tokens binary, number binary, seen binary, weight binary"
    return found.drop("words", "times").groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(joined, result)


def sorting(values: np.ndarray) -> np.ndarray:
    """The order that sorts ``values``.  Where a value and its place fit in 64 bits, both are sorted as one number, which is much faster."""
    bits = len(values).bit_length()
    if values.dtype == np.uint64 or not len(values) or int(values.max()).bit_length() + bits > 63:
        return np.argsort(values)
    return np.sort(values << bits | np.arange(len(values))) & ((1 << bits) - 1)


@dataclass(frozen=True)
class Runs:
    """The different runs among some tokens, in the order of their last two words' keys.

    ``first`` and ``second`` are the different pairs; ``before`` is what stands before the pair ``of_pair``.
    ``pair`` and ``triple`` say which of these each token ends.
    """

    keys: np.ndarray
    first: np.ndarray
    second: np.ndarray
    before: np.ndarray
    of_pair: np.ndarray
    pair: np.ndarray
    triple: np.ndarray

    @classmethod
    def of(cls, before: np.ndarray, first: np.ndarray, second: np.ndarray) -> Runs:
        keys = pair_key(first, second)
        pair, triple = np.empty((2, len(keys)), np.int64)

        def number(values: np.ndarray, into: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Number the different ``values`` in their order; returns the order and where in it each begins."""
            order = sorting(values)
            new = np.append(True, np.diff(values[order]) != 0)
            into[order] = np.cumsum(new) - 1
            return order, new

        number(keys, pair)
        # One number for each triple, in the order of pairs; much faster to sort than two columns.
        order, new = number(pair * (before.max() - UNKNOWN + 1) + before - UNKNOWN, triple)
        new_pair = np.append(True, np.diff(pair[order]) != 0)
        pairs, triples = order[new_pair], order[new]
        return cls(keys[pairs], first[pairs], second[pairs], before[triples], pair[triples], pair, triple)

    def cells(self, times: np.ndarray, buckets: int) -> Iterator[tuple]:
        """A row for each bucket that has some of the runs, with how many ``times`` each occurs."""
        for bucket, start, end in bucket_ends(self.keys, buckets):
            a, b = np.searchsorted(self.of_pair, [start, end])
            sizes = np.bincount(self.of_pair[a:b] - start)
            columns = self.first[start:end], self.second[start:end], sizes, self.before[a:b], times[a:b]
            yield bucket, *map(packed, columns)


def bucket_ends(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int]]:
    """Buckets of sorted ``keys``, with the positions where each starts and ends."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    starts = np.nonzero(np.append(True, bucket[1:] != bucket[:-1]))[0] if len(keys) else []
    return zip([int(bucket[start]) for start in starts], starts, [*starts[1:], len(keys)])


def tokens_of(block: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a numbered block: its place among the different words, whether it starts a text, and the two numbers before it and its own."""
    lengths, tokens = unpacked([block["lengths"]]), unpacked([block["tokens"]])
    starts = np.zeros(len(tokens), bool)
    starts[np.cumsum(lengths) - lengths] = True
    second = unpacked([block["number"]])[tokens]
    first = np.where(starts, START, np.roll(second, 1))
    return tokens, starts, np.where(starts, NOTHING, np.roll(first, 1)), first, second


def cells_of(found: DataFrame, buckets: int) -> DataFrame:
    """The different runs of each numbered block, dealt into buckets."""

    def of_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                runs = Runs.of(*tokens_of(block)[2:])
                rows = [(block["block"], *row) for row in runs.cells(np.bincount(runs.triple), buckets)]
                yield pd.DataFrame(rows, columns=["block", "bucket", "first", "second", "sizes", "before", "times"])

    return found.select("block", "lengths", "tokens", "number").mapInPandas(of_blocks, f"block long, {CELL}")


def counted(cells: DataFrame, buckets: int, answer: bool) -> DataFrame:
    """The runs of all blocks with their counts: one row for each bucket, with ``MODEL`` as its block.

    ``pair_kinds`` and ``triple_kinds`` say how many runs occur once, twice and so on, as far as discounts need it.
    With ``answer``, each block also gets a row from each bucket: the counts of its own ``pairs`` and ``triples``.
    """

    def summed(cells: pd.DataFrame) -> pd.DataFrame:
        bucket, sizes = cells["bucket"].iat[0], [unpacked([cell]) for cell in cells["sizes"]]
        ends = np.cumsum([[len(of_cell), of_cell.sum()] for of_cell in sizes], axis=0)[:-1].T
        sizes = np.concatenate(sizes)
        first, second = (np.repeat(unpacked(cells[name]), sizes) for name in ("first", "second"))
        runs = Runs.of(unpacked(cells["before"]), first, second)
        times = np.bincount(runs.triple, unpacked(cells["times"])).astype(np.int64)
        row = next(runs.cells(times, 1))[1:]
        counts = np.bincount(runs.of_pair, times).astype(np.int64), times[runs.before != NOTHING]
        kinds = [np.bincount(n[n <= RELIABLE + 1], minlength=RELIABLE + 2) for n in counts]
        rows = [(MODEL, bucket, *row, *kinds, None, None)]
        if answer:
            own = counts[0][runs.pair[np.cumsum(sizes) - sizes]], times[runs.triple]
            answers = zip(cells["block"], *[map(packed, np.split(n, at)) for n, at in zip(own, ends)])
            rows += [(block, bucket, *[None] * 7, pairs, triples) for block, pairs, triples in answers]
        names = ["first", "second", "sizes", "before", "times", "pair_kinds", "triple_kinds", "pairs", "triples"]
        return pd.DataFrame(rows, columns=["block", "bucket", *names])

    kinds = "pair_kinds array<long>, triple_kinds array<long>"
    dealt = cells.repartition(buckets, "bucket").groupBy("bucket")
    return dealt.applyInPandas(summed, f"block long, {CELL}, {kinds}, pairs binary, triples binary")


def discounts(kinds: list[int]) -> np.ndarray:
    """The share of each count that Katz's form of the Good-Turing estimate keeps, up to the first reliable one.

    ``kinds`` says how many runs have each count.  Where too few different counts are known to estimate a
    share, half an occurrence is taken off.
    """
    shares = np.ones(RELIABLE + 2)
    beyond = (RELIABLE + 1) * kinds[RELIABLE + 1] / max(kinds[1], 1)
    for n in range(1, RELIABLE + 1):
        estimate = (n + 1) * kinds[n + 1] / (n * max(kinds[n], 1))
        kept = (estimate - beyond) / (1 - beyond) if beyond < 1 else 0.0
        shares[n] = kept if 0 < kept < 1 else 1 - 0.5 / n
    return shares


def kept(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Discounted ``counts``."""
    return counts * shares[np.minimum(counts, RELIABLE + 1)]


def divisor(seen: np.ndarray) -> np.ndarray:
    """What the counts after a context seen so often are divided by.

    All counts after it may be reliable, so half an occurrence is left for other words.
    """
    return seen + 0.5 * (seen > RELIABLE)


@dataclass(frozen=True)
class Model:
    """The model's tables, and the numbers that hold for all texts.

    ``words`` has the hash ``word``, the ``number``, the count ``seen`` and the log10 of the backoff ``weight`` of each word.
    ``runs`` has the longer runs, and ``weights`` the log10 of the backoff weights of its pairs, both a row for
    each of ``buckets`` parts.  ``shares`` are the discounts of runs of one, two and three words.
    """

    words: DataFrame
    runs: DataFrame
    weights: DataFrame
    buckets: int
    shares: list[np.ndarray]
    texts: int
    tokens: int
    known: int
    over: float
    log_unknown: float
    log_start: float = 0.0


def by_frequency(found: DataFrame) -> DataFrame:
    """The different words of all blocks with their count ``seen``, numbered from the most frequent one on."""
    words = found.select(F.explode(F.arrays_zip("words", "times")).alias("of")).groupBy(F.col("of.words").alias("word"))
    words = words.agg(F.sum("of.times").alias("seen")).orderBy(F.desc("seen"), "word")
    # Rows are numbered within each range of the sorted words; the ranges before it are added after that.
    return words.withColumn("row", F.monotonically_increasing_id())


def with_numbers(ranked: DataFrame) -> DataFrame:
    part = F.shiftright("row", 33)
    sizes = sorted(ranked.groupBy(part.alias("part")).count().collect())
    starts = np.cumsum([1] + [size["count"] for size in sizes])
    offsets = [(size["part"], int(start)) for size, start in zip(sizes, starts)]
    offsets = ranked.sparkSession.createDataFrame(offsets, "part long, start long")
    number = F.col("start") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    return ranked.join(F.broadcast(offsets), part == F.col("part")).select("word", "seen", number.alias("number"))


def kinds_in(counts: DataFrame, name: str) -> list[int]:
    return [n or 0 for n in counts.agg(*[F.sum(F.col(name)[n]) for n in range(RELIABLE + 2)]).first()]


def train(texts: DataFrame) -> Model:
    """Count the runs of words in ``texts`` (``text``) and estimate the model."""
    return _trained(texts.select(F.lit(None).cast("string").alias("doc_id"), "text"), scored=False)[0]


def train_and_score(docs: DataFrame) -> tuple[Model, DataFrame]:
    """The model of ``docs`` (``doc_id``, ``text``), and what ``score`` returns for them under it."""
    return _trained(docs, scored=True)


def _trained(docs: DataFrame, scored: bool) -> tuple[Model, DataFrame | None]:
    with ExitStack() as steps, ExitStack() as until_scored:

        def step(df: DataFrame, stem: str) -> DataFrame:
            return steps.enter_context(saved(df, stem))

        with saved(blocks(docs), "blocks") as found:
            buckets = max(1, found.count())
            ranked = with_numbers(step(by_frequency(found), "ranked-words"))
            # Different counts: at most the square root of twice the number of tokens.
            steps_down = ranked.groupBy("seen").count().orderBy(F.desc("seen")).collect()
            ends = ranked.where(F.col("word") == END).first()
            known = ranked.withColumn("weight", F.lit(0.0))
            found = until_scored.enter_context(saved(numbered(found, known, buckets), "numbered-blocks"))
        rows = save(counted(cells_of(found, buckets), buckets, scored), "model-runs")
        counts = rows.where(F.col("block") == MODEL).select("bucket", "first", "second", "sizes", "before", "times", "pair_kinds", "triple_kinds")

        documents = ends["seen"] if ends else 0
        sizes = np.array([row["count"] for row in steps_down], np.int64)
        levels = np.array([documents, *[row["seen"] for row in steps_down]], np.int64)
        firsts = np.cumsum([0, 1, *sizes])[:-1]

        def seen(numbers: np.ndarray) -> np.ndarray:
            """How often each word occurs, or the start."""
            return levels[np.searchsorted(firsts, numbers, "right") - 1]

        kinds = [0] * (RELIABLE + 2)
        for row in steps_down:
            if row["seen"] <= RELIABLE + 1:
                kinds[row["seen"]] = row["count"]
        shares = [discounts(kinds), *[discounts(kinds_in(counts, name)) for name in ("pair_kinds", "triple_kinds")]]
        tokens = int((levels[1:] * sizes).sum())
        # Half an occurrence at least is left for unknown words.
        mass = float((kept(levels[1:], shares[0]) * sizes).sum())
        over = max(tokens, mass + 0.5)
        model = Model(ranked, counts, None, buckets, shares, documents, tokens, int(sizes.sum()), over, math.log10(1 - mass / over))
        own_scores = None
        if scored:
            # All their runs are known, so no backoff weight is used.
            own = rows.where(F.col("block") != MODEL).select("block", "bucket", "pairs", F.lit(None).cast("binary").alias("weights"), "triples")
            own_scores = save(_scores(found, own, model, docs.schema["doc_id"].dataType), "scores")
        until_scored.close()

        def after_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, row in batch.iterrows():
                    first, second, pairs, _ = opened(row)
                    words, at = np.unique(first, return_inverse=True)
                    sums = [np.bincount(at, kept(pairs, shares[1])), np.bincount(at, kept(seen(second), shares[0]) / over)]
                    yield pd.DataFrame({"number": words, "kept": sums[0], "lower": sums[1], "over": divisor(seen(words))})

        sums = counts.select("first", "second", "sizes", "times").mapInPandas(
            after_words, "number long, kept double, lower double, over double"
        )
        sums = sums.groupBy("number").agg(F.sum("kept").alias("kept"), F.sum("lower").alias("lower"), F.first("over").alias("over"))
        weight = F.log10((1 - F.col("kept") / F.col("over")) / (1 - F.col("lower")))
        word_weights = step(sums.select("number", weight.alias("weight")), "word-weights")
        start = word_weights.where(F.col("number") == START).first()
        words = save(ranked.join(word_weights, "number", "left").select("word", "number", "seen", F.coalesce("weight", F.lit(0.0)).alias("weight")), "model-words")

        def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, row in batch.iterrows():
                    first, _, pairs, of_pair = opened(row)
                    before, times = unpacked([row["before"]]), unpacked([row["times"]])
                    whole = np.nonzero(before != NOTHING)[0]
                    keys = pair_key(before[whole], first[of_pair[whole]])
                    order = np.argsort(keys)
                    keys, whole = keys[order], whole[order]
                    columns = before[whole], first[of_pair[whole]], times[whole], pairs[of_pair[whole]]
                    rows = [(bucket, *[packed(column[a:b]) for column in columns]) for bucket, a, b in bucket_ends(keys, buckets)]
                    yield pd.DataFrame(rows, columns=["bucket", "before", "first", "times", "pairs"])

        def weighted(cells: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
            first, second, pairs, _ = opened(runs.iloc[0])
            words = unpacked(cells["first"])
            at = np.searchsorted(pair_key(first, second), pair_key(unpacked(cells["before"]), words))
            lower = kept(unpacked(cells["pairs"]), shares[1]) / divisor(seen(words))
            used = np.bincount(at, kept(unpacked(cells["times"]), shares[2]), len(pairs)) / divisor(pairs)
            weights = np.log10((1 - used) / (1 - np.bincount(at, lower, len(pairs))))
            return pd.DataFrame({"bucket": runs["bucket"], "weights": [packed(weights.astype(np.float32))]})

        cells = counts.drop("pair_kinds", "triple_kinds").mapInPandas(
            contexts, "bucket long, before binary, first binary, times binary, pairs binary"
        )
        weights = (
            cells.repartition(buckets, "bucket")
            .groupBy("bucket")
            .cogroup(counts.select("bucket", "first", "second", "sizes", "times").repartition(buckets, "bucket").groupBy("bucket"))
            .applyInPandas(weighted, "bucket long, weights binary")
        )
        weights = save(weights, "model-weights")
    return replace(model, words=words, weights=weights, log_start=start["weight"] if start else 0.0), own_scores


def opened(row: pd.Series) -> tuple[np.ndarray, ...]:
    """A bucket's runs: both words of each pair and its count, then the pair of each triple."""
    first, second, sizes, times = (unpacked([row[name]]) for name in ("first", "second", "sizes", "times"))
    of_pair = np.repeat(np.arange(len(first)), sizes)
    return first, second, np.bincount(of_pair, times).astype(np.int64), of_pair


def answered(questions: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    """The model's counts and weights for the runs that blocks ask for, in the order of each question."""
    first, second, pairs, of_pair = opened(model.iloc[0]) if len(model) else np.empty((4, 0), np.int64)
    keys = pair_key(first, second)
    triple_keys = pair_key(keys[of_pair].view(np.int64), unpacked(model["before"]))
    order = np.argsort(triple_keys)
    triple_keys, times = triple_keys[order], unpacked(model["times"])[order]
    weights = unpacked(model["weights"], np.float32)
    rows = []
    for _, row in questions.iterrows():
        first, second, _, of_pair = opened(row)
        asked = pair_key(first, second)
        of_triples = values(triple_keys, pair_key(asked[of_pair].view(np.int64), unpacked([row["before"]])), times)
        rows.append((row["block"], row["bucket"], *map(packed, values(keys, asked, pairs, weights) + of_triples)))
    return pd.DataFrame(rows, columns=["block", "bucket", "pairs", "weights", "triples"])


def _scores(found: DataFrame, answers: DataFrame, model: Model, id_type: DataType) -> DataFrame:
    """Scores of the texts in numbered blocks, from the ``answers`` that each bucket has for their runs.

    Without ``weights``, all runs are known.
    """
    shares, over, texts = model.shares, model.over, model.texts
    log_unknown, log_start, base = model.log_unknown, model.log_start, model.tokens + model.known + 1

    def scored(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block, answers = block.iloc[0], answers.sort_values("bucket")
        tokens, starts, *numbers = tokens_of(block)
        runs = Runs.of(*numbers)
        seen, weight = unpacked([block["seen"]])[tokens], unpacked([block["weight"]], np.float32)[tokens].astype(np.float64)
        pairs, triples = unpacked(answers["pairs"])[runs.pair], unpacked(answers["triples"])[runs.triple]
        if answers["weights"].isna().all():
            pair_weight = np.zeros(len(tokens))
        else:
            pair_weight = unpacked(answers["weights"], np.float32)[runs.pair].astype(np.float64)

        def share(counts: np.ndarray, shares: np.ndarray, over: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
            """The log10 of what a seen run keeps, or else the backed off value."""
            values = np.array(otherwise, np.float64)
            known = counts > 0
            values[known] = np.log10(kept(counts[known], shares) / over[known])
            return values

        one = share(seen, shares[0], np.full(len(seen), over), np.full(len(seen), log_unknown))
        last_seen, last_weight = np.where(starts, texts, np.roll(seen, 1)), np.where(starts, log_start, np.roll(weight, 1))
        two = share(pairs, shares[1], divisor(last_seen), last_weight + one)
        three = share(triples, shares[2], np.where(starts, 1, divisor(np.roll(pairs, 1))), np.roll(pair_weight, 1) + two)
        of_text = np.cumsum(starts) - 1

        def total(of_tokens: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(of_text, of_tokens)

        return pd.DataFrame(
            {
                "doc_id": block["doc_ids"],
                "n_tokens": total(),
                "n_known": total(seen > 0).astype(np.int64),
                "base_score": total(np.log10((seen + 1) / base)),
                "score": total(np.where(starts, two, three)),
            }
        )

    result = "doc_id string, n_tokens long, n_known long, base_score double, score double"
    scores = found.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(scored, result)
    return scores.withColumn("doc_id", F.col("doc_id").cast(id_type))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) scored: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    ``base_score`` is the log10 probability under single words with one added to every count.
    """
    buckets = model.buckets

    def scores_of(portion: DataFrame) -> DataFrame:
        with saved(numbered(portion, model.words, buckets), "numbered-blocks") as found:
            questions = cells_of(found, buckets).repartition(buckets, "bucket").groupBy("bucket")
            parts = model.runs.drop("pair_kinds", "triple_kinds").repartition(buckets, "bucket")
            parts = parts.join(model.weights.repartition(buckets, "bucket"), "bucket").groupBy("bucket")
            answers = questions.cogroup(parts).applyInPandas(
                answered, "block long, bucket long, pairs binary, weights binary, triples binary"
            )
            with saved(answers, "answers") as answers:
                return save(_scores(found, answers, model, docs.schema["doc_id"].dataType), "scores")

    with saved(blocks(docs), "blocks") as found:
        portions = max(1, min(PORTIONS, math.ceil(PORTIONS * found.count() / buckets)))
        portion = F.pmod(F.xxhash64("block"), F.lit(portions))
        return reduce(DataFrame.union, [scores_of(found.where(portion == n)) for n in range(portions)])
