"""Training corpus from raw documents, stage by stage.

Each stage takes all documents that the one before kept.  All but the last return
documents with their columns unchanged; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import mixing, piece_bpe, secrets, simhash, toxicity
from stratus.llm.tables import read_table
from stratus.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below 0.3, as learnt from ``labels``."""
    labelled = read_table(spark, tables_dir, "documents")
    model = toxicity.fit(labelled, read_table(spark, tables_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link at 3 bits or fewer."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked in their texts."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, as often as their source's weight asks for:
    none more than twice, and some not at all where a source outgrows its share."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, end id included."""
    return piece_bpe.tokenized(docs.select("doc_id", "source", "text")).select(
        "doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.  Every stage's result is written to the
    shared scratch folder, so a failed run can be looked into stage by stage."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
