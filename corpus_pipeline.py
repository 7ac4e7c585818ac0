"""Turn a raw ``documents`` table into packed training sequences.

Each stage takes all documents that the one before has kept. ``run`` writes what a stage returns as
Parquet in the shared work folder and reads it again for the next, so a lost executor never costs
more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import mixing, packing, quality, secrets, simhash
from starforge.session import new_work_dir
from starforge.sources.catalog import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def reject_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    kept = quality.judge_quality(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id, once."""
    first = simhash.near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*COLUMNS).dropDuplicates(["doc_id"])


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    table = secrets.train_ratio_table(secrets.labelled_strings(docs))
    return secrets.redact_secrets(docs, table).select(*COLUMNS)


def sample_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics reach their target shares."""
    return mixing.sampling_probabilities(docs).where("sampled").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", reject_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", sample_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a dataset folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
