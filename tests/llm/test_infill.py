"""Fill-in-the-middle texts against a plain version and a round trip.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from fareframe.llm import infill

TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "one line\n", "a\nb\nc", "a\n\n\nb\r\nc\x0bd\u2028e\n", "has <S> inside\nb", "near <\nP> miss\n<<P\nS>\n",
    "$1 \\2\n$3\n", "é😀\n😀\n" * 40, "line\n" * 50_000, "x" * 300_000, "x" * 100_000 + "\n" + "y" * 100_000,
]


def plain(text, key):
    """Units, form, output, and lengths of prefix and middle."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h1, h2, _, h4 = (int(h[n : n + 8], 16) for n in (0, 8, 16, 24))
    if not text or re.search("<P>|<S>|<M>", text):
        return len(units), "plain", text, None, None
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h4 % 100 < 50
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", output, len(prefix), len(middle)


def test_reordered_texts_match_a_plain_version(spark):
    rows = [(key, text) for key, text in enumerate(TEXTS * 4)] + [(3, "a\nb\nc")] * 2
    docs = spark.createDataFrame(rows, "key long, text string")
    cut = infill.fill_in_middle(docs, "text", "key")
    output, form = F.col("output"), F.col("form")
    found = cut.select("row.*", "n", "form", "output", *infill.part_lengths(output, form), infill.restored(output, form)).collect()
    assert len(found) == len(rows)
    for key, text, *result, back in found:
        assert tuple(result) == plain(text or "", key)
        assert back == (text or "")


def test_layout(spark):
    layout = infill.Layout(unit=r"\S*\s|\S+", prefix="$1", suffix="(", middle="\\", share=50, suffix_first=0)
    docs = spark.range(200).select("id", F.lit("some words to cut").alias("text"))
    cut = infill.fill_in_middle(docs, "text", "id", layout)
    rows = cut.select("form", infill.restored(F.col("output"), F.col("form"), layout).alias("back")).collect()
    assert {row["form"] for row in rows} == {"plain", "psm"} and {row["back"] for row in rows} == {"some words to cut"}
    assert 60 < sum(row["form"] == "plain" for row in rows) < 140


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb", 1)], "key long, n string, output int")
    cut = infill.fill_in_middle(docs, "n", "key").first()
    assert cut["n"] == 2 and cut["row"]["n"] == "a\nb" and cut["row"]["output"] == 1
    assert infill.fill_in_middle(docs.limit(0), "n", "key").count() == 0
