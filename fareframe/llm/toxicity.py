"""Score texts for toxicity with a support vector machine over gapped letter sequences.

Two words are alike in so far as they share sequences of four letters in the same order, where
other letters may lie between them at a discount.  So an insult with inserted, doubled or swapped
letters still resembles the insult; dashes and the like inside a word are dropped, and words spelt
with spaces or dots are joined.  Sentences are compared by their words.  The machine sees this
subsequence string kernel only through a few hundred landmark words (Nystroem's method).  As the
kernel is an inner product over sequences, the trained machine folds into one weight per sequence.

Labels belong to whole documents.  A sentence of a labelled document takes its label, and landmarks
are the words that set toxic documents apart most, besides common ones, so that the many harmless
sentences of toxic documents do not blur the machine.  A document scores as its most toxic word, on a
probability scale fitted to the labelled documents.

The machine is fitted on the driver to a bounded sample of labelled documents (``Sample``); scoring
covers whole texts of any length.

Defined cases: a null or empty text scores as one without toxic words; repeated rows are scored each;
an empty table gives an empty result; labels of one kind only give every document the same score,
the share of toxic labels (0 without labels).
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareframe.llm.storage import save

#: Distances between the four letters of a sequence: up to two letters lie between them, or three.
GAPS = [gaps for gaps in product((1, 2, 3), repeat=3) if sum(gaps) <= 5] + [(2, 2, 2)]
DISCOUNT = 0.5
SEQUENCES = 1 << 20  # four letters of 32 kinds each
#: Words whose value a task keeps.
KNOWN_WORDS = 200_000
SENTENCE_END = ".!?\n"


def _plain(code: int) -> str | None:
    char = chr(code)
    if char.isspace() or char in SENTENCE_END:
        return char
    return unicodedata.normalize("NFD", char)[0].lower() if char.isalnum() else None


#: Latin letters without case and accents; punctuation is dropped.
PLAIN = {code: _plain(code) for code in range(0x250)}
SENTENCE = re.compile(f"[{SENTENCE_END}]+")
#: Three or more single letters with spaces or dots between them.
SPACED_OUT = re.compile(r"[ .](?:[^\s.][ .]){3,}")


@dataclass(frozen=True)
class Sample:
    """Bounds of what the machine is fitted to: documents of each label, their length, sentences."""

    toxic: int = 1500
    clean: int = 3000
    n_chars: int = 20_000
    sentences: int = 6_000
    landmarks: int = 256


@dataclass(frozen=True)
class Model:
    """Weight of each letter sequence, and the scale from a document's value to its score."""

    sequences: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * values + self.offset, -50, 50)))


def sentences(text: str) -> list[list[str]]:
    """The words of each sentence of ``text``, without case, accents and punctuation."""
    plain = f" {text.translate(PLAIN)} "
    plain = SPACED_OUT.sub(lambda match: f" {match[0].replace(' ', '').replace('.', '')} ", plain)
    return [words for part in SENTENCE.split(plain) if (words := part.split())]


def letter_sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences of ``words``: word number, sequence and its share of the word, which has length 1."""
    text = "\0" + "\0".join(words) + "\0" * 9
    letters = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), "<u2").astype(np.int32)
    kinds = np.where(letters == 0, 0, np.where((letters >= 97) & (letters < 123), letters - 96, 27 + letters % 5))
    number = np.cumsum(kinds == 0) - 1  # a word starts with the mark before it
    last = len(kinds) - 8
    rows, found, shares = [], [], []
    for a, b, c in GAPS:
        first, second, third, fourth = (kinds[at : last + at] for at in (0, a, a + b, a + b + c))
        ends_in = number[a + b + c : last + a + b + c]
        inside = (second > 0) & (third > 0) & (ends_in - (fourth == 0) == number[:last])
        rows.append(number[:last][inside])
        found.append((first << 15 | second << 10 | third << 5 | fourth)[inside])
        shares.append(np.full(len(rows[-1]), DISCOUNT ** (a + b + c - 3)))
    rows, found, shares = map(np.concatenate, (rows, found, shares))
    length = np.sqrt(np.bincount(rows, weights=shares**2, minlength=len(words)))
    return rows, found, (shares / length[rows]).astype(np.float32)


def word_values(words: list[str], weights: np.ndarray) -> np.ndarray:
    """What the machine makes of each word: the inner product of its sequences and ``weights``."""
    rows, found, shares = letter_sequences(words)
    return np.bincount(rows, weights=weights[found] * shares, minlength=len(words))


def landmark_words(toxic: list[list[list[str]]], clean: list[list[list[str]]], number: int) -> list[str]:
    """Half the words that toxic documents hold more often than clean ones, most telling first, half common ones."""
    in_toxic, in_clean = (Counter(word for doc in docs for word in {w for s in doc for w in s}) for docs in (toxic, clean))

    def telling(word: str) -> float:
        more = in_toxic[word] / len(toxic) - in_clean[word] / len(clean)
        return more / np.sqrt(in_toxic[word] + in_clean[word] + 1)

    known = sorted((word for word in in_toxic if len(word) > 2), key=lambda word: (-telling(word), word))
    common = sorted((word for word in in_clean if len(word) > 2), key=lambda word: (-in_clean[word], word))
    spread = common[: 4 * number : 8]
    return list(dict.fromkeys(known[: number // 2] + spread[: number - number // 2]))


def sums_by_row(rows: np.ndarray, parts: Iterator[tuple[slice, np.ndarray]], shape: tuple[int, int]) -> np.ndarray:
    """Sums of the vectors that ``parts`` gives for slices of the ascending ``rows``."""
    total = np.zeros(shape, np.float32)
    for part, vectors in parts:
        own = rows[part]
        starts = np.concatenate([[0], np.nonzero(np.diff(own))[0] + 1])
        total[own[starts]] += np.add.reduceat(vectors, starts)
    return total


def sentence_vectors(chosen: list[list[str]], landmarks: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    """Each sentence in landmark coordinates: the sum over its words."""
    words, number = np.unique([word for sentence in chosen for word in sentence], return_inverse=True)
    place = np.full(SEQUENCES, -1)
    place[sequences] = np.arange(len(sequences))
    rows, found, shares = letter_sequences(words.tolist())
    known = np.nonzero(place[found] >= 0)[0]
    known = known[np.argsort(rows[known], kind="stable")]
    rows, found, shares = rows[known], place[found[known]], shares[known]

    def slices(number: int) -> Iterator[slice]:
        return (slice(at, at + 20_000) for at in range(0, number, 20_000))

    by_word = sums_by_row(
        rows, ((s, landmarks[found[s]] * shares[s, None]) for s in slices(len(rows))), (len(words), landmarks.shape[1])
    )
    sentence = np.repeat(np.arange(len(chosen)), [len(words) for words in chosen])
    return sums_by_row(
        sentence, ((s, by_word[number[s]]) for s in slices(len(sentence))), (len(chosen), landmarks.shape[1])
    )


def support_vector_machine(vectors: np.ndarray, toxic: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Weights that separate ``vectors`` by a margin, by Newton steps on the squared hinge loss."""
    sign = np.where(toxic, 1.0, -1.0)
    weights = np.zeros(vectors.shape[1])
    for _ in range(15):
        near = sign * (vectors @ weights) < 1
        inside = vectors[near].astype(np.float64)
        curve = inside.T @ inside / len(vectors) + penalty * np.eye(len(weights))
        weights = np.linalg.solve(curve, inside.T @ sign[near] / len(vectors))
    return weights


def fit_scale(values: np.ndarray, toxic: np.ndarray, toxic_share: float) -> tuple[float, float]:
    """Slope and offset of the toxic probability given a document's value, at ``toxic_share`` overall."""
    scale = np.abs(values).max() or 1.0
    inputs = np.stack([values / scale, np.ones(len(values))], axis=1)
    weight = np.where(toxic, toxic_share / toxic.mean(), (1 - toxic_share) / (1 - toxic.mean()))
    line = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -50, 50)))
        slope = inputs.T @ (weight * (toxic - chance)) - 1e-2 * line
        curve = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        line = line + np.linalg.solve(curve, slope)
    return float(line[0] / scale), float(line[1])


def train(toxic: list[str], clean: list[str], toxic_share: float, sample: Sample = Sample()) -> Model:
    """Fit the machine to texts of toxic and clean documents."""
    if not toxic or not clean:
        share = min(max(toxic_share, 1e-9), 1 - 1e-9)
        return Model(np.empty(0, np.int64), np.empty(0, np.float32), 0.0, float(np.log(share / (1 - share))))
    kept: dict[str, str] = {}  # one copy of each word
    docs = [
        [[[kept.setdefault(word, word) for word in words] for words in sentences(text)] for text in texts]
        for texts in (toxic, clean)
    ]
    rows, found, shares = letter_sequences(words := landmark_words(*docs, sample.landmarks) or ["-"])
    known = np.unique(found)
    kernel_map = np.zeros((len(words), len(known)), np.float32)
    np.add.at(kernel_map, (rows, np.searchsorted(known, found)), shares)
    size, turn = np.linalg.eigh((kernel_map @ kernel_map.T).astype(np.float64))
    kept = size > 1e-6 * size[-1]
    landmarks = np.ascontiguousarray(((turn[:, kept] / np.sqrt(size[kept])).T @ kernel_map).T.astype(np.float32))

    draw = np.random.default_rng(0)
    chosen, labels = [], []
    for label, texts in zip((True, False), docs):
        every = [sentence for doc in texts for sentence in doc]
        picked = draw.permutation(len(every))[: sample.sentences]
        chosen += [every[at] for at in picked]
        labels += [label] * len(picked)
    del docs, kept
    vectors = sentence_vectors(chosen, landmarks, known)
    vectors = np.concatenate([vectors, np.ones((len(vectors), 1), np.float32)], axis=1)
    weights = (landmarks @ support_vector_machine(vectors, np.array(labels))[:-1]).astype(np.float32)

    values = TextValues(Model(known, weights, 1.0, 0.0))
    found = np.array(values([*toxic, *clean]))
    is_toxic = np.arange(len(found)) < len(toxic)
    return Model(known, weights, *fit_scale(found, is_toxic, toxic_share))


class TextValues:
    """Values of texts: that of each text's most toxic word.  Words are valued once and kept."""

    def __init__(self, model: Model):
        self.weights = np.zeros(SEQUENCES, np.float32)
        self.weights[model.sequences] = model.weights
        self.known: dict[str, float] = {}

    def __call__(self, texts: list[str]) -> list[float]:
        found = []
        for text in texts:
            words = {word for sentence in sentences(text) for word in sentence}
            if new := [word for word in words if word not in self.known]:
                if len(self.known) > KNOWN_WORDS:
                    self.known, new = {}, list(words)
                self.known.update(zip(new, word_values(new, self.weights).tolist()))
            found.append(max(map(self.known.__getitem__, words), default=0.0))
        return found


def fit(docs: DataFrame, labels: DataFrame, sample: Sample = Sample()) -> Model:
    """Fit the machine to a sample of ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``).

    The sample takes the labelled documents with the lowest hashes of their ids.
    """
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    ids = [
        known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(number)
        for kind, number in ((1, sample.toxic), (0, sample.clean))
    ]
    chosen = save(ids[0].union(ids[1]), "toxicity-sample")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.length("text") <= sample.n_chars)
    rows = texts.select("toxic", "text").limit(2 * (sample.toxic + sample.clean)).toPandas().sort_values("text")
    toxic = rows["toxic"] == 1
    return train(rows["text"][toxic].tolist(), rows["text"][~toxic].tolist(), share, sample)


def toxicity(text: Column, model: Model) -> Column:
    """Chance that each ``text`` is toxic, from 0 to 1."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        values = TextValues(model)
        for texts in batches:
            yield pd.Series(model.score(np.array(values(texts.tolist()), float)))

    return scored(F.coalesce(text, F.lit("")))
