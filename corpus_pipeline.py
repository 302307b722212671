"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before kept.  ``run`` writes every stage's result to the
session's shared checkpoint folder before the next one reads it, so a lost executor costs no more
than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.llm import mixing, packing, queries, secret_scan, simhash, toxicity
from fareframe.llm.storage import save
from fareframe.sources.files import read_table_file


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, judged by a model learnt from the labelled ones."""
    model = queries.toxicity_model(docs, read_table_file(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle=3, bits=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as a mix of their sources to target weights takes them."""
    return mixing.mixed_documents(docs, mixing.mixing_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the tokenised documents, placed in training sequences."""
    return packing.pack(docs, packing.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed training sequences of the documents in ``data_dir``."""
    docs = read_table_file(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name)
    return docs
