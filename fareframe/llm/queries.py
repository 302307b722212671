"""The operators applied to whole tables: functions of a session and a folder of table files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.llm import html_text, infill, katz, merkle, mixing, packing, quality, secret_scan, segment_search, simhash, spot_signatures, toxicity, warc
from fareframe.sources.files import read_table_file
from fareframe.sources.workspace import scratch_path

#: Documents with this chance of being toxic, or a higher one, count as toxic.
TOXIC_FROM = 0.3
#: Documents with this chance of being good, or a higher one, count as good.
GOOD_FROM = 0.5


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(read_table_file(spark, data_dir, "documents"), shingle=3, bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, spans, and a digest of them."""
    return secret_scan.secret_report(read_table_file(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in which training sequence."""
    docs = read_table_file(spark, data_dir, "documents")
    return packing.pack(docs, packing.default_vocabulary(), with_ids=False).drop("ids")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the documents' sources to target weights takes from each document."""
    docs = read_table_file(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.words_taken(docs, mixing.mixing_plan(docs))
    return mixed.select("doc.doc_id", "mix.*")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """The toxicity model learnt from the labels of three quarters of the ids."""
    return toxicity.fit(docs, labels.where(~_held_out()))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, and whether its label was held out from learning."""
    docs = read_table_file(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table_file(spark, data_dir, "labels"))
    scores = docs.select("doc_id", _held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page to web archives, read them back, and report what the archives hold."""
    archives = scratch_path(spark, "archives")
    warc.write_archives(read_table_file(spark, data_dir, "pages"), archives, smallest_revisit=100)
    found = warc.captures(warc.read_records(spark, archives, with_payload=False))
    return found.select(
        F.col("metadata.fields")["page"].cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        F.col("metadata.fields")["repeats"].cast("long").alias("refers_to"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page and its length in code points."""
    pages = read_table_file(spark, data_dir, "pages")
    return pages.select("page_id", "url", html_text.page_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches by inner product of every 20th vector id, over whole-number components."""
    vectors = read_table_file(spark, data_dir, "embeddings").select(
        "vec_id", segment_search.whole_numbers(F.col("embedding"), 64).alias("vector")
    )
    return segment_search.search(vectors, F.col("vec_id") % 20 == 0, k=20)


def spot_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and of an edited copy, and how alike they and the next one are."""
    docs = read_table_file(spark, data_dir, "documents").select("doc_id", "text")
    return spot_signatures.compare_with_edits(docs, spot_signatures.following_ids(docs))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a model learnt from six sevenths of the ids."""
    docs = read_table_file(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    # Rows without an id are not learnt from, but scored.
    model, scores = katz.train_and_score(docs.where(~held_out))
    return scores.union(katz.score(docs.where(F.coalesce(held_out, F.lit(True))), model)).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's digest and proof in a manifest by source, and whether a later copy still agrees.

    In the copy, half of the documents have lost their line ends, as careless tools do.
    """
    docs = read_table_file(spark, data_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copied = merkle.row_digest(*fields, F.replace("text", F.lit("\n"), F.lit("")))
    leaves = docs.select("doc_id", "source", merkle.row_digest(*fields, F.col("text")).alias("leaf"), F.when(damaged, copied).alias("copied"))
    proven = merkle.manifest(leaves, group="source", order="doc_id", leaf="leaf")
    folded = merkle.proven_root(F.coalesce("row.copied", "row.leaf"), F.col("proof"))
    return proven.select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        "root",
        merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document reordered for filling in the middle: how it was cut, and digests of both texts."""
    docs = read_table_file(spark, data_dir, "documents").select("doc_id", "text")
    cut = infill.fill_in_middle(docs, text="text", key="doc_id")
    prefix_chars, middle_chars = infill.part_lengths(F.col("output"), F.col("form"))
    return cut.select(
        "row.doc_id",
        "n",
        "form",
        prefix_chars.alias("prefix_chars"),
        middle_chars.alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is of good quality, and whether its label was held out from learning."""
    docs = read_table_file(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.fit(docs, read_table_file(spark, data_dir, "labels").where(~held_out))
    scores = docs.select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
