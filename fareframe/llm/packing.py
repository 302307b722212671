"""Pack tokenised documents into training sequences of a fixed length.

Each task packs the documents of its partition as they come, holding a fixed number of open
sequences.  What a document has beyond whole sequences goes to the open sequence that it fills
best.  When it fits in none and no more may be opened, it fills up the fullest one, which is
emitted, and what is left of it is placed again.  At the end the open sequences are merged: the
emptiest ones are cut up to fill the others, and what is left over is cut at powers of two, which
need no padding.  So no sequence is padded, nothing is shuffled, and a task holds a few thousand
tokens besides the documents of one batch.

Tokens are those of a byte-level BPE vocabulary.  A word is encoded once and then looked up.  The marker
``<|endoftext|>`` in a text is a token of its own.

Defined cases: a null or empty text is one end token; repeated rows are packed each on their own,
and so are rows without an id; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE splits a text before it merges bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: In a text, this is one token, which comes after all others.
MARKER = "<|endoftext|>"
END = b"\x00\x00\x00\x00"
#: Words whose tokens a task keeps.
KNOWN_WORDS = 400_000
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def load_vocabulary(path: str) -> dict[bytes, int]:
    """Token ranks from a ``.tiktoken`` file: base64 of the token's bytes and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class WordEncoder(dict):
    """Token ids (little-endian, 4 bytes each) of words, with a fixed text before each word."""

    def __init__(self, encoding: tiktoken.Encoding, before: str):
        self.encoding, self.before = encoding, before

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        ids = self[word] = np.array(self.encoding.encode_ordinary(self.before + word), "<u4").tobytes()
        return ids


class TextEncoder:
    """Token ids of a text."""

    #: A single space between other characters is where two words part for certain.
    parting = re.compile(r"(?<=\S) (?=\S)")
    doubtful = re.compile(r"\s\s|^\s|\s$")

    def __init__(self, ranks: dict[bytes, int]):
        encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first, self.further = WordEncoder(encoding, ""), WordEncoder(encoding, " ")
        self.marker = len(ranks).to_bytes(4, "little")

    def __call__(self, text: str) -> bytes:
        if MARKER in text:
            return self.marker.join(map(self.ordinary, text.split(MARKER)))
        return self.ordinary(text)

    def ordinary(self, text: str) -> bytes:
        words = self.parting.split(text) if self.doubtful.search(text) else text.split(" ")
        further = self.further
        return self.first[words[0]] + b"".join([further[w] for w in words[1:]])


class Packer:
    """Places pieces of documents into sequences of ``size`` tokens, ``windows`` of them open."""

    def __init__(self, size: int, windows: int, first_id: int):
        self.size, self.windows, self.next_id = size, windows, first_id
        self.open: dict[int, list[tuple]] = {}
        self.free: list[tuple[int, int]] = []  # room and number of each open sequence, in order
        self.number = 0
        self.done: list[tuple] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while total - start >= self.size:
            self.emit([(doc_id, start, self.size, total, ids)])
            start += self.size
        while start < total:
            length = total - start
            at = bisect_left(self.free, (length,))
            if at == len(self.free) and len(self.free) < self.windows:
                self.number += 1
                self.open[self.number] = []
                insort(self.free, (self.size, self.number))
                at = len(self.free) - 1
            room, number = self.free.pop(at if at < len(self.free) else 0)
            length = min(length, room)
            cut = ids if length == total else ids[4 * start : 4 * (start + length)]
            self.open[number].append((doc_id, start, length, total, cut))
            start += length
            if length == room:
                self.emit(self.open.pop(number))
            else:
                insort(self.free, (room - length, number))

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, length, total, ids in pieces:
            if len(ids) > 4 * length:
                ids = ids[4 * start : 4 * (start + length)]
            self.done.append((doc_id, start, length, zlib.crc32(ids), total, self.next_id, offset, ids))
            offset += length
        self.next_id += 1

    def finish(self) -> None:
        """Merge the open sequences into full ones and at most one of each power of two."""
        pieces = [piece for _, number in self.free for piece in self.open[number]]
        left = sum(piece[2] for piece in pieces)
        while left:
            room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= room
            taken = []
            while room:
                doc_id, start, length, total, ids = pieces.pop(0)
                if length > room:
                    pieces.insert(0, (doc_id, start + room, length - room, total, ids[4 * room :]))
                    length, ids = room, ids[: 4 * room]
                taken.append((doc_id, start, length, total, ids))
                room -= length
            self.emit(taken)
        self.open, self.free = {}, []


def pack(
    docs: DataFrame, vocabulary: str, size: int = 1024, windows: int = 64, with_ids: bool = True
) -> DataFrame:
    """Pieces of ``docs`` (``doc_id``, ``text``) and where each lies in which sequence.

    ``start`` counts the document's tokens before the piece and ``doc_tokens`` all of them, the
    end token (id 0) included.  ``ids_crc32`` is the checksum of the piece's ids as little-endian
    32-bit numbers, which ``ids`` holds (null without ``with_ids``).  ``vocabulary`` is the path
    of a ``.tiktoken`` file.  ``size`` is a power of two.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = TextEncoder(ranks.value)
        packer = Packer(size, windows, TaskContext.get().partitionId() << 40)
        names = [column.split()[0] for column in PIECES.split(", ")]

        def rows() -> pd.DataFrame:
            done, packer.done = packer.done, []
            frame = pd.DataFrame(done, columns=names)
            frame["doc_id"] = pd.Series([row[0] for row in done], dtype="Int64")
            return frame if with_ids else frame.assign(ids=None)

        for batch in batches:
            for doc_id, has_id, text in zip(batch["doc_id"].tolist(), batch["has_id"].tolist(), batch["text"].tolist()):
                packer.add(doc_id if has_id else None, encode(text) + END)
                if len(packer.done) >= 20_000:
                    yield rows()
        packer.finish()
        yield rows()

    # A null among the ids would turn a batch of them into floating-point numbers.
    doc_id = F.col("doc_id")
    rows = docs.select(F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNotNull().alias("has_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(packed, PIECES)


def default_vocabulary() -> str:
    """The 50,000-token byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
