"""Text corpus operators against plain versions, round trips and hand-made rows.

All texts, tokens and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fareframe.llm import html_text, katz, mixing, packing, queries, secret_scan, segment_search, simhash, spot_signatures
from fareframe.llm import toxicity, warc
from fareframe.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
TEXTS = [
    None,
    "",
    "   ",
    "One",
    "the same words as before and the end",
    "the same words as before and the end",
    "Ünïcode text with  double  spaces\n\n and the rest \x1c of it ",
    "word " * 30_000,
    "x" * 20_000,
    "a\tb\x0bc d e 😀 f",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, None, [None, "a", "b"][n % 3], 0) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_packing_round_trip(docs, none):
    vocabulary = packing.default_vocabulary()
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(vocabulary), "byte_bpe_50k.json"))
    pieces = packing.pack(docs, vocabulary, size=64, windows=3).toPandas()
    for doc_id, found in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(found["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids + [0]
        assert found["start"].tolist() == [0, *found["length"].cumsum()[:-1]]
        assert [zlib.crc32(part) for part in found["ids"]] == found["ids_crc32"].tolist()
    for _, found in pieces.sort_values("offset").groupby("sequence_id"):
        length = found["length"].sum()
        assert length & (length - 1) == 0 and length <= 64  # full, or cut where no padding is needed
        assert found["offset"].tolist() == [0, *found["length"].cumsum()[:-1]]
    assert packing.pack(none, vocabulary).count() == 0


def test_packing_keeps_large_ids_beside_missing_ones(spark):
    rows = [(9007199254740993, "a b"), (None, "c"), (9007199254740993, "a b")]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), packing.default_vocabulary())
    assert {r.doc_id for r in pieces.collect()} == {9007199254740993, None}


def test_secrets():
    token = "abcdefghijklmnopqrstuvwxyz0123"
    good = f"ghp_{token}{secret_scan.base62_crc32(token)}"
    text = f"é Password: 'hunter2x' token=abc AKIA{'B7' * 8} {'0f' * 12} {good} {good[:-1]}! secret token = abcdef"
    found = secret_scan.find_secrets(text, secret_scan.keyword_automaton())
    assert [(kind, text[a:b]) for kind, a, b in found] == [
        ("assign", "Password: 'hunter2x"),
        ("access", "AKIA" + "B7" * 8),
        ("hex", "0f" * 12),
        ("token", good),
        ("assign", "token = abcdef"),
    ]
    assert secret_scan.mask("ab secret", [("hex", 0, 1), ("hex", 0, 2)]) == "[SECRET] secret"


def test_secret_report_of_odd_texts(docs, none):
    rows = secret_scan.secret_report(docs).collect()
    assert len(rows) == len(TEXTS) and {r.base_sha256 for r in rows} == {hashlib.sha256(b"").hexdigest()}
    assert secret_scan.mask_secrets(none).count() == 0


def test_fingerprints_match_a_plain_count(docs, none):
    def plain(text):
        found = [w.encode().lower() for w in words(text)]
        shingles = [b" ".join(found[n : n + 3]) for n in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [found[n].fingerprint % 2**64 for n in range(len(TEXTS))] == [plain(text) for text in TEXTS]
    assert [found[n].component_id for n in (0, 1, 2, 4, 5)] == [0, 0, 0, 4, 4]
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.keep_one_of_each(docs).columns == docs.columns


def test_one_row_of_each_group_is_kept(spark):
    one, two, three, four = (" ".join(f"{kind}{n}" for n in range(30)) for kind in ("a", "b", "c", "d"))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (None, four), (None, four), (None, one), (5, None), (5, "")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text or "", r.doc_id) for r in kept) == [("", 5), (one, 1), (two, 2), (three, 3), (four, None)]


def test_close_fingerprints_are_all_linked(spark):
    draw = np.random.default_rng(3)
    values = set(draw.integers(0, 2**63, 40).tolist())
    for _ in range(4):  # grow chains and clusters by flipping one to three bits
        values |= {value ^ (1 << int(a)) ^ (1 << int(b)) for value in values for a, b in draw.integers(0, 63, (1, 2))}
    values = sorted(values)
    root = {value: value for value in values}

    def find(value):
        while root[value] != value:
            value = root[value]
        return value

    for n, one in enumerate(values):
        for other in values[n + 1 :]:
            if (one ^ other).bit_count() <= 2:
                a, b = sorted((find(one), find(other)))
                root[b] = a
    prints = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.close_links(prints, 2)).collect()}
    assert {value: found.get(value, value) for value in values} == {value: find(value) for value in values}


def test_mix_meets_its_targets(docs, none):
    found = mixing.words_taken(docs, mixing.mixing_plan(docs)).select("doc.source", "mix.*").toPandas()
    by_source = found.fillna({"source": "~"}).groupby("source")
    assert found["size"].tolist() == [len(words(text)) for text in TEXTS]
    assert (by_source["taken"].sum() - by_source["target"].first()).abs().max() <= 0.5
    assert by_source["target"].first().sum() == pytest.approx(1.5 * found["size"].sum())
    assert (found["taken"] <= 2 * found["size"]).all()
    mixed = mixing.mixed_documents(docs, mixing.mixing_plan(docs))
    assert mixed.columns == docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == found["taken"].sum()
    assert mixing.mixed_documents(none, mixing.mixing_plan(none)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    long = "<p>" + "é" * 60 + "</p>"
    pages = [(3, "http://a.example/\r\nx", long), (1, None, long), (2, "b", "short"), (4, "c", "short"), (5, "d", None), (9, "e", long)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame, str(tmp_path / "archives"))
    rows = {int(r.metadata.fields["page"]): r for r in warc.captures(warc.read_records(spark, str(tmp_path / "archives"))).collect()}
    assert {n: (r.response.record_type, r.metadata.fields.get("repeats")) for n, r in rows.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", "1"), 4: ("response", None), 5: ("response", None), 9: ("revisit", "1"),
    }
    for page_id, _, html in pages:
        response, payload = rows[page_id].response, (html or "").encode()
        assert (response.payload_bytes, response.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert response.payload is None or bytes(response.payload) == payload
        assert rows[page_id].request.record_type == "request"


def test_archives_of_repeated_and_missing_ids(spark, tmp_path):
    one, two = "x" * 200, "y" * 200
    pages = [(1, "a", one), (1, "a", one), (1, "b", two), (0, "c", two), (None, "d", one), (None, "e", None)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    rows = warc.captures(warc.read_records(spark, str(tmp_path / "archives"))).collect()
    found = [(r.metadata.fields.get("page"), r.response.target, r.response.record_type, r.metadata.fields.get("repeats")) for r in rows]
    assert sorted(found, key=str) == sorted(
        [("1", "a", "response", None)] * 2
        + [("1", "b", "revisit", "0"), ("0", "c", "response", None), (None, "d", "response", None), (None, "e", "response", None)],
        key=str,
    )


def test_main_text():
    page = """<html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header>
    <nav><a href=/>Home</a><p>menu</nav><div id="cookie-notice">We use cookies</div><div class="content"><h1>Head &amp; line</h1>
    <p>First&nbsp;  part<br>goes on <b>here</b>.<script>var x = "</p>";</script><p>The second one is longer than that.</div>
    <aside>Side</aside><section class="comments"><article>I disagree</article></section><form><p>Send</form><footer>foot</footer>"""
    assert html_text.main_text(page) == "Head & line First part goes on here. The second one is longer than that."
    assert [html_text.main_text(text) for text in ("", "just text", "<nav>menu")] == ["", "just text", ""]


@pytest.mark.parametrize("lines", range(2, 7))
def test_main_text_of_few_lines(lines):
    """An article whose last paragraph is by far the longest stays whole."""
    texts = ["Heading", *(f"Short {n}." for n in range(lines - 2)), "long " * 200 + "end"]
    assert html_text.main_text("<article><p>" + "<p>".join(texts) + "</article>") == " ".join(texts)
    assert html_text.smoothed(np.eye(lines)[-1]).argmax() == lines - 1


@pytest.mark.parametrize(
    "wrapper",
    [
        "<div class='layout with-sidebar'><p>{}</p></div>",
        "<div class='layout with-sidebar'><article><p>{}</p></article></div>",
        "<article class='post social'><p>{}</p></article>",
        "<div class='social'><article><p>{}</p></article></div>",
        "<div class='widget'><main><p>{}</p></main></div>",
        "<form id='page'><div><article><p>{}</p></article></div></form>",
        "<form id='page'><div class='ad'>Buy</div><p>{}</p></form>",
        "<main><form><p>{}</p></form></main>",
        "<p>{}</p><div class='related'><article>Another one</article></div><form>Your name</form>",
        "<article><p>{}</p><form>Your name</form></article><article class='comment'>I disagree</article>",
    ],
)
def test_main_text_in_wrappers(wrapper):
    text = "This is what the page is about, at some length."
    assert html_text.main_text(f"<body><nav>Home</nav>{wrapper.format(text)}<footer>foot</footer>") == text
    comments = f"<div class='comments'><article>{text}</article></div><aside><article>{text}</article></aside>"
    assert html_text.main_text(comments) == ""


def test_main_text_goes_on_after_an_advert():
    texts = [*(["long " * 179 + "words"] * 8), "short " * 9 + "lines", "short " * 9 + "lines", "short " * 8 + "end"]
    paragraphs = [f"<p>{text}</p>" for text in texts]
    page = "".join([*paragraphs[:8], "<div class='ad'>Buy this</div>", *paragraphs[8:]])
    for whole in (f"<body>{page}</body>", f"<body><div>{page}</div></body>", f"<body><form>{page}</form></body>"):
        assert html_text.main_text(whole) == " ".join(texts)
    assert html_text.main_text(f"<body><p>Our site</p><nav>Home</nav>{'<hr>' * 4}{page}</body>") == " ".join(texts)


def test_search_matches_all_products(spark):
    draw = np.random.default_rng(5)
    rows = [(n, [float(x) for x in draw.integers(-3, 4, 5)]) for n in range(300)]
    rows += [(300, None), (301, [1.0, None]), (302, [math.nan]), (303, [math.inf]), (304, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    whole = vectors.withColumn("vector", segment_search.whole_numbers(F.col("vector"), 64))
    found = segment_search.search(whole, F.col("vec_id") % 50 == 0, k=7).toPandas()
    known = {n: np.pad(np.array(v) * 64, (0, 5 - len(v))) for n, v in rows if n < 300 or n == 304}
    for query, best in found.groupby("query_id"):
        scores = sorted((-int(v @ known[query]), n) for n, v in known.items() if n != query)[:7]
        assert list(zip(-best.sort_values("rank")["score"], best.sort_values("rank")["vec_id"])) == scores
    assert found["query_id"].nunique() == 6


def test_search_with_repeated_queries_and_empty_vectors(spark):
    rows = [(0, [1.0]), (0, [1.0]), (0, [-1.0]), (1, [2.0]), (2, [3.0]), (3, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = segment_search.search(vectors, F.col("vec_id") == 0, k=2).collect()
    assert sorted(map(tuple, found)) == sorted([(0, 1, 2, 3), (0, 2, 1, 2)] * 2 + [(0, 1, 3, 0), (0, 2, 1, -2)])
    empty = vectors.where("vec_id = 3")
    assert segment_search.search(empty, F.lit(True)).count() == 0
    assert segment_search.search(empty.limit(0), F.lit(True)).count() == 0


def test_spot_signatures(docs, none):
    found = {r.doc_id: r for r in spot_signatures.compare_with_edits(docs, spot_signatures.following_ids(docs)).collect()}
    for n, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[n - 1] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert found[n].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[5].near_next == 1 and found[5].fingerprint == found[4].fingerprint != ""
    assert found[0].fingerprint == "" and found[6].near_next == 0
    assert spot_signatures.compare_with_edits(none, spot_signatures.following_ids(none)).count() == 0


def test_spot_signatures_of_repeated_and_missing_ids(spark):
    rows = [(1, "abcdef")] * 5 + [(2, "uvwxyz12")] * 4 + [(2, "st"), (None, "left alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = spot_signatures.compare_with_edits(docs, spot_signatures.following_ids(docs)).collect()

    def edited(*texts):
        return [hashlib.sha256(text.encode()).hexdigest() for text in texts]

    expected = edited(*["abcst"] * 5, *["uvwxabcd"] * 4, "sa", "left ")
    assert sorted(r.edited_sha256 for r in found) == sorted(expected)


def test_spot_signatures_of_lists(spark):
    """One common word in a long list doesn't stand for all of it."""
    colours, tools = (" ".join(f"{kind}{n}" for n in range(60)) for kind in ("colour", "tool"))
    spot = " the same spot "
    texts = [colours + spot + tools, colours + " the other place " + tools, tools[:200] + spot + "x", colours[:200] + spot + "y"]
    found = spark.createDataFrame([texts], "a string, b string, c string, d string").select(
        *(spot_signatures.signatures(F.col(name)).alias(name) for name in "abcd")
    )
    near, far = found.select(spot_signatures.likeness(F.col("a"), F.col("b")), spot_signatures.likeness(F.col("c"), F.col("d"))).first()
    assert near > 0.9 and far < 0.1


class PlainKatz:
    """The language model counted in dictionaries, one run at a time."""

    def __init__(self, texts):
        self.counts = Counter()
        for text in texts:
            chain = self.chain(text)
            self.counts.update(("<s>",) if n == 0 else chain[n : n + 1] for n in range(len(chain)))
            self.counts.update(chain[n : n + length] for length in (2, 3) for n in range(len(chain) - length + 1))
        self.known = [run[0] for run in self.counts if len(run) == 1 and run != ("<s>",)]
        self.tokens = sum(self.counts[word,] for word in self.known)
        self.kinds = Counter((len(run), n) for run, n in self.counts.items() if run != ("<s>",))

    @staticmethod
    def chain(text):
        return ("<s>", *re.sub("[A-Z]", lambda letter: letter[0].lower(), " ".join(words(text))).split(" "), "</s>") if words(text) else ("<s>", "</s>")

    def kept(self, run):
        n, kinds = self.counts[run], self.kinds
        if n > 5:
            return n
        beyond = 6 * kinds[len(run), 6] / max(kinds[len(run), 1], 1)
        estimate = (n + 1) * kinds[len(run), n + 1] / (n * kinds[len(run), n])
        share = (estimate - beyond) / (1 - beyond) if beyond < 1 else 0
        return n * (share if 0 < share < 1 else 1 - 0.5 / n)

    def chance(self, run):
        """The probability of the last word after the words before it."""
        if len(run) == 1:
            over = max(self.tokens, sum(self.kept((word,)) for word in self.known) + 0.5)
            return self.kept(run) / over if self.counts[run] else 1 - sum(self.kept((word,)) for word in self.known) / over
        seen = self.counts[run[:-1]]
        over = seen + 0.5 * (seen > 5)
        if self.counts[run]:
            return self.kept(run) / over
        after = [word for word in self.known if self.counts[(*run[:-1], word)]]
        left = 1 - sum(self.kept((*run[:-1], word)) for word in after) / over if after else 1
        return left / (1 - sum(self.chance((*run[1:-1], word)) for word in after)) * self.chance(run[1:])


def test_katz_matches_a_plain_model(spark, docs, none, monkeypatch):
    """Scores match plain counts, also in small blocks; after each context, all words share all of the chance."""
    trained = ["a b a b a c", "a b d", "b a b", "a a b c", None, "c a b a", "a B\tc d"] * 3 + ["b c e a b", "e a", "f"]
    plain = PlainKatz(trained)
    for context in ["<s>", "a", "b", "c", "d", "new"]:
        assert sum(plain.chance((context, word)) for word in [*plain.known, "new"]) == pytest.approx(1)
        for before in ["<s>", "a", "b", "c"]:
            assert sum(plain.chance((before, context, word)) for word in [*plain.known, "new"]) == pytest.approx(1)

    asked = ["a b", "A\tb new a", "d", "", None, "a b", "b a b a c", "new new a b c", "e a b d f", "c " * 50]
    for size in (katz.BLOCK, 20):
        monkeypatch.setattr(katz, "BLOCK", size)
        model = katz.train(spark.createDataFrame([(text,) for text in trained], "text string"))
        assert (model.tokens, model.known) == (plain.tokens, len(plain.known))
        scores = katz.score(spark.createDataFrame([*enumerate(asked), (None, "a b")], "doc_id long, text string"), model).collect()
        assert len(scores) == len(asked) + 1
        for r in scores:
            chain = plain.chain(asked[r.doc_id or 0])
            seen = [plain.counts[word,] for word in chain[1:]]
            assert (r.n_tokens, r.n_known) == (len(seen), sum(n > 0 for n in seen))
            assert r.base_score == pytest.approx(sum(math.log10((n + 1) / (plain.tokens + len(plain.known) + 1)) for n in seen))
            runs = [chain[max(0, n - 2) : n + 1] for n in range(1, len(chain))]
            assert r.score == pytest.approx(sum(math.log10(plain.chance(run)) for run in runs), rel=1e-5)
    assert katz.score(none, model).isEmpty()
    assert {r.score for r in katz.score(docs, katz.train(none)).collect()} == {0.0}
    assert katz.score(docs, katz.train(docs)).count() == len(TEXTS)


def test_katz_scores_its_own_texts_without_looking_runs_up(spark, monkeypatch):
    """Texts that the model learns from get the scores that a lookup gives, from the counting alone."""
    texts = ["a b a b a c", "a b d", None, "  ", " A b\x0bd ", "a b d", "b\x1cc a"] * 2 + ["e f g h"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "a b")], "doc_id long, text string").coalesce(2)
    for size in (katz.BLOCK, 40):
        monkeypatch.setattr(katz, "BLOCK", size)
        with monkeypatch.context() as unused:
            unused.setattr(katz, "answered", None)
            model, scores = katz.train_and_score(docs)
            found = sorted(scores.collect(), key=str)
        expected = sorted(katz.score(docs, model).collect(), key=str)
        assert [r[:3] for r in found] == [r[:3] for r in expected] and len(found) == len(texts) + 1
        assert [r[3:] for r in found] == [pytest.approx(r[3:]) for r in expected]


def test_katz_knows_runs_seen_once(spark):
    """A run of two or three words that occurs once in training is likelier than the same words apart."""
    texts = [f"w{n} x{n} y{n} z{n}" for n in range(20)] + ["p x0 q", "r x0 s"]
    model = katz.train(spark.createDataFrame([(text,) for text in texts], "text string"))
    asked = ["w1 x1 y1 z1", "w1 x2 y3 z4", "p x0 q", "p x0 s"]
    scores = katz.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model)
    found = {r.doc_id: r.score for r in scores.collect()}
    assert found[0] > found[1] + 1 and found[2] > found[3] + 0.1


def test_toxicity_learns_and_tolerates_spelling():
    clean = [f"the garden is green and quiet today number {n} with some trees" for n in range(60)]
    toxic = [f"the garden is green you numbskull number {n} with some trees" for n in range(30)]
    model = toxicity.train(toxic, clean, 0.3)
    values = toxicity.TextValues(model)
    asked = ["quiet green trees", "", "what a numbskull", "n.u.m.b.s.k.u.l.l", "n u m b s k u l l you", "numbbskxull"]
    scores = model.score(np.array(values(asked)))
    assert max(scores[:2]) < 0.3 <= min(scores[2:])
    assert toxicity.train([], clean, 0.0).score(np.zeros(1))[0] < 0.01


def test_toxicity_of_held_out_documents(spark, sf001):
    scores = queries.toxicity_scores(spark, sf001).toPandas()
    labels = spark.read.parquet(f"{sf001}/labels.parquet").toPandas()
    known = scores[scores["held_out"]].merge(labels, on="doc_id")
    assert ((known["predicted"] == 1) == (known["toxic"] == 1)).mean() > 0.9


def test_pipeline(spark, sf0001):
    source = spark.read.parquet(f"{sf0001}/documents.parquet")
    pieces = corpus_pipeline.run(spark, sf0001)
    kept = pieces.select("doc_id").distinct().count()
    assert 0 < kept < source.count()
