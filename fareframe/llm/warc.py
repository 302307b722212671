"""Web captures as WARC archives: write them, read them back, and put transactions together.

A capture is three records: the request, the response, and metadata.  The request and the metadata
name the response in ``WARC-Concurrent-To``.  A page whose payload is that of another page becomes a
``revisit`` record, which refers to the other response instead of repeating the payload.

Archives are written and read by Spark's own sources, so they may lie in any storage it reaches.
``captures`` joins the records of a transaction by their identifiers into one nested row.

Defined cases: a null payload is an empty one and a null address an empty one; line breaks in an
address are dropped; rows that repeat a page id are captures of their own, and so
are those without one, which repeat no other page; records of one transaction that lack a response are left out; an empty table gives an empty result.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.llm.storage import save

#: Captures in one archive at most, which bounds what a task holds when it reads one.
CAPTURES_PER_FILE = 5_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "transaction string, record_id string, record_type string, target string, "
    "payload_digest string, payload_bytes long, fields map<string,string>, payload binary"
)


def revisits(pages: DataFrame, smallest: int) -> DataFrame:
    """Pages that repeat the payload of a page with a smaller id: ``page_id``, ``digest``, ``original``.

    Payloads shorter than ``smallest`` bytes are never repeats.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = save(
        pages.where(F.octet_length(payload) >= smallest).select("page_id", F.sha2(payload, 256).alias("digest")),
        "payload-digests",
    )
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
    repeated = digests.join(shared.where("pages > 1"), "digest").where("page_id <> original")
    return save(repeated.select("page_id", "digest", "original").distinct(), "revisits")


def record_id(kind: int, page_id: Column) -> Column:
    """An identifier made from the kind of record, the page's id and its payload's digest."""
    digits = F.md5(F.concat_ws(" ", F.coalesce(page_id.cast("string"), F.lit("-")), "digest"))
    parts = [digits.substr(1, 4), F.lit("4000"), digits.substr(5, 4), digits.substr(9, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", F.concat(F.lit(kind), digits.substr(21, 7)), *parts), F.lit(">"))


def record(fields: dict[str, Column | str], block: Column) -> Column:
    """The text of one WARC record; fields that are null are left out."""
    lines = [
        F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n")), F.lit(""))
        for name, value in fields.items()
    ]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block), F.lit("\r\n\r\n"))
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, length, block, F.lit("\r\n\r\n"))


def write_archives(pages: DataFrame, path: str, smallest_revisit: int = 100) -> None:
    """Write a capture of each row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``path``."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    ).join(revisits(pages, smallest_revisit), ["page_id", "digest"], "left")
    own = record_id(1, F.col("page_id"))
    repeats = F.col("original").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload"),
        F.lit("\r\n\r\n"),
    )
    common = {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": F.col("url")}
    request = record(
        {"WARC-Type": "request", "WARC-Record-ID": record_id(2, F.col("page_id")), "WARC-Concurrent-To": own, **common},
        F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\n\r\n")),
    )
    response = record(
        {
            "WARC-Type": F.when(repeats, "revisit").otherwise("response"),
            "WARC-Record-ID": own,
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
            "WARC-Profile": F.when(repeats, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(repeats, record_id(1, F.col("original"))),
            **common,
        },
        F.concat(http, F.when(repeats, "").otherwise(F.col("payload"))),
    )
    metadata = record(
        {"WARC-Type": "metadata", "WARC-Record-ID": record_id(3, F.col("page_id")), "WARC-Concurrent-To": own, **common},
        F.concat(
            *[F.coalesce(F.concat(F.lit(f"{name}: "), F.col(of), F.lit("\r\n")), F.lit("")) for name, of in (("page", "page_id"), ("repeats", "original"))]
        ),
    )
    # The writer ends each row with the line feed that the last record ends with.
    text = F.concat(request, response, metadata)
    rows.select(text.substr(F.lit(1), F.length(text) - 1).alias("value")).write.option(
        "maxRecordsPerFile", CAPTURES_PER_FILE
    ).text(path, compression="gzip")


def fields_of(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the first empty line, by lower-case name."""
    fields = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def parse_archive(archive: io.BufferedIOBase, with_payload: bool) -> Iterator[tuple]:
    """The records of an archive, one after another, as rows of ``RECORDS``."""
    while line := archive.readline():
        if not line.strip():
            continue  # between records
        head = fields_of(archive)
        block = io.BytesIO(archive.read(int(head["content-length"])))
        kind, payload, digest, size, fields = head["warc-type"], None, None, None, {}
        if kind in ("response", "revisit"):
            block.readline()
            fields = fields_of(block)
            payload = block.read()
            digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
            if kind == "revisit":  # the payload is in the record referred to
                digest, size, payload = head["warc-payload-digest"].rpartition(":")[2], int(fields["content-length"]), None
        elif kind == "metadata":
            fields = fields_of(block)
        own = head["warc-record-id"]
        together = head.get("warc-concurrent-to", own)
        yield together, own, kind, head.get("warc-target-uri"), digest, size, fields, payload if with_payload else None


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``path``; ``transaction`` is the identifier of its response."""

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [column.split()[0] for column in RECORDS.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for row in parse_archive(io.BufferedReader(gzip.open(io.BytesIO(content))), with_payload):
                    rows.append(row)
                    if len(rows) == 3_000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parsed, RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """One nested row for each response or revisit, with the request and metadata of its transaction."""
    record_of = F.struct(*[c for c in records.columns if c != "transaction"])

    def first(kind: str) -> Column:
        return F.first(F.when(F.col("record_type") == kind, record_of), ignorenulls=True).alias(kind)

    answered = F.col("record_type").isin("response", "revisit")
    around = records.where(~answered).groupBy("transaction").agg(first("request"), first("metadata"))
    responses = records.where(answered).select("transaction", record_of.alias("response"))
    return responses.join(around, "transaction", "left").select("transaction", "request", "metadata", "response")
