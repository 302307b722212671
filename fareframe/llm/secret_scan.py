"""Find secrets in texts, and mask them.

An Aho-Corasick automaton looks for the keywords that secrets start with, in one pass over a text;
only where one occurs is a regular expression tried, anchored there.  Tokens that carry a checksum
count only if it is right.  Long hexadecimal strings have no keyword and are looked for directly.

Defined cases: a null text is an empty one; repeated rows are each scanned; an empty table gives
an empty result.  Offsets count code points, and the end is exclusive.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds that are found by their form alone, in the order in which spans at one place are listed.
PLAIN_KINDS = ("assign", "access", "hex")
#: Kinds that also carry a checksum.
CHECKED_KINDS = ("token",)
ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Access tokens of code hosts and package registries: 30 random characters, then their CRC-32.
CHECKED_TOKEN = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "token": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
FOUND = "spans array<struct<kind:string,start:int,end:int>>"
MASK = "[SECRET]"


def base62_crc32(text: str) -> str:
    """CRC-32 of ``text`` in base 62, six digits long."""
    value, digits = zlib.crc32(text.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = DIGITS[digit] + digits
    return digits


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, keywords: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the secrets in ``text``, by start, then by kind as listed."""
    # One byte for each character keeps offsets; only A to Z change case.
    plain = text.encode("latin-1", "replace").lower().decode("latin-1")
    hits = sorted((end + 1 - length, kind) for end, (kind, length) in keywords.iter(plain))
    found, free_from = [], dict.fromkeys(KEYWORDS, 0)
    for start, kind in hits:
        if start < free_from[kind]:
            continue  # inside the last match of this kind
        pattern = {"assign": ASSIGNMENT, "access": ACCESS_KEY, "token": CHECKED_TOKEN}[kind]
        match = pattern.match(text, start)
        if match is None:
            continue
        free_from[kind] = match.end()
        if (
            (kind == "assign" and len(match[1]) >= 6)
            or (kind == "access" and len(match[0]) >= 20)
            or (kind == "token" and match[2] == base62_crc32(match[1]))
        ):
            found.append((kind, start, match.end()))
    found += [("hex", *match.span()) for match in HEX.finditer(text)]
    order = PLAIN_KINDS + CHECKED_KINDS
    return sorted(found, key=lambda span: (span[1], order.index(span[0])))


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every span replaced; spans that overlap are replaced together."""
    kept, at = [], 0
    for _, start, end in spans:
        if start >= at:
            kept += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of the secrets in each text of ``docs``."""

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keywords = keyword_automaton()
        for batch in batches:
            spans = [
                [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text, keywords)] for text in batch["text"]
            ]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(scanned, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {FOUND}")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each plain kind, all spans, and a digest of the plain ones."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["kind"].isin(*PLAIN_KINDS))
    return scan(docs).select(
        "doc_id",
        *[number(kind) for kind in PLAIN_KINDS],
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask, and ``n_chars`` counted anew."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        keywords = keyword_automaton()
        return texts.map(lambda text: mask(text, find_secrets(text, keywords)), na_action="ignore")

    changed = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed
