"""Score texts for quality by how well they compress.

Two dictionaries for zstandard are built from labelled texts, one from good and one from bad ones.  A
text is compressed with each, and whichever saves more bytes tells which texts it resembles.  Texts are
compressed in pieces of some hundred bytes, because a long text would soon be its own dictionary and
say little about the given ones.  The difference of both sizes for each byte of text becomes a chance
of being good, on a scale fitted to labelled texts that had no part in the dictionaries.

The model is fitted on the driver to a bounded sample of labelled documents (``Sample``); scoring covers
whole texts of any length and keeps one piece in memory beside the text.

Defined cases: a null or empty text scores as one that both dictionaries compress alike; repeated rows are
scored each; an empty table gives an empty result; where labels of one kind are missing, every document
gets the same score, the share of good labels (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareframe.llm.storage import save
from fareframe.llm.toxicity import fit_scale

#: Bytes of text that are compressed at once.
PIECE = 500
LEVEL = 3
#: Added to every text's length, so that a few bytes more or less tell little about a short text.
STEADY = 50


@dataclass(frozen=True)
class Sample:
    """Bounds of what the model is fitted to: documents of each label, their length, dictionary bytes."""

    docs: int = 2_000
    n_chars: int = 20_000
    dictionary: int = 65_536


@dataclass(frozen=True)
class Model:
    """Dictionaries of bad and of good texts, and the scale from a text's value to its score."""

    bad: bytes
    good: bytes
    slope: float
    offset: float

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * values + self.offset, -50, 50)))


def pieces(text: str) -> list[bytes]:
    """``text`` in UTF-8, cut into pieces of equal length; the last may be shorter."""
    content = text.encode("utf-8", "surrogatepass")
    return [content[at : at + PIECE] for at in range(0, len(content), PIECE)]


def dictionary(texts: list[str], size: int) -> bytes:
    """What ``texts`` have in common, in at most ``size`` bytes; all of them where they are shorter."""
    samples = [piece for text in texts for piece in pieces(text)]
    if sum(map(len, samples)) <= size:
        return b"".join(samples)
    return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()


class TextValues:
    """Bytes that the dictionary of good texts saves over that of bad ones, for each byte of a text."""

    def __init__(self, model: Model):
        self.compressors = [self.compressor(content) for content in (model.bad, model.good)]

    @staticmethod
    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(content)
        known.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)

    def __call__(self, text: str) -> float:
        cut = pieces(text)
        bad, good = (sum(len(compressor.compress(piece)) for piece in cut) for compressor in self.compressors)
        return (bad - good) / (sum(map(len, cut)) + STEADY)


def train(bad: list[str], good: list[str], good_share: float, sample: Sample = Sample()) -> Model:
    """Fit the model to texts of bad and good documents: dictionaries to one half, the scale to the other."""
    if len(bad) < 2 or len(good) < 2:
        share = min(max(good_share, 1e-9), 1 - 1e-9)
        return Model(b"", b"", 0.0, float(np.log(share / (1 - share))))
    contents = [dictionary(texts[::2], sample.dictionary) for texts in (bad, good)]
    values = np.array([*map(TextValues(Model(*contents, 1.0, 0.0)), bad[1::2] + good[1::2])])
    return Model(*contents, *fit_scale(values, np.arange(len(values)) >= len(bad) // 2, good_share))


def fit(docs: DataFrame, labels: DataFrame, sample: Sample = Sample()) -> Model:
    """Fit the model to a sample of ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``quality``).

    The sample takes the labelled documents with the lowest hashes of their ids.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    share = known.agg(F.avg("quality")).first()[0]
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = [known.where(F.col("quality") == kind).orderBy(*by_hash).limit(sample.docs) for kind in (0, 1)]
    chosen = save(ids[0].union(ids[1]), "quality-sample")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.length("text") <= sample.n_chars)
    rows = texts.orderBy(*by_hash, "text").limit(4 * sample.docs).toPandas()
    bad, good = (rows["text"][rows["quality"] == kind].tolist() for kind in (0, 1))
    return train(bad, good, 0.5 if share is None else share, sample)


def quality(text: Column, model: Model) -> Column:
    """Chance that each ``text`` is good, from 0 to 1."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        value = TextValues(model)
        for texts in batches:
            yield pd.Series(model.score(np.array([*map(value, texts)], float)))

    return scored(F.coalesce(text, F.lit("")))
