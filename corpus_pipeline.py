"""From raw documents to a training corpus.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the other input tables, and returns
the documents that go on; ``run`` writes every stage's result as Parquet and reads it for the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, mixing, quality, secret_scan, simhash
from marketlens.llm.queries import read
from marketlens.llm.storage import broadcast_within, materialize

#: Up to so many digests of rejected texts are sent to every executor instead of shuffling the texts.
BROADCAST_DIGESTS = 200_000


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality ranking, learned from all labels, does not reject."""
    model = quality.learn_quality(docs, read(spark, folder, "labels"))
    return docs.where(quality.score_quality(model, F.col("text")) >= quality.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return simhash.one_of_each(docs, shingle=4, max_bits=4)


def _digest() -> Column:
    """Texts are told apart by content, so that rows without an id are judged too."""
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def _without(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """``docs`` without the texts whose digests are listed."""
    listed = materialize(digests.toDF("_rejected").distinct(), "rejected-texts")
    return docs.join(broadcast_within(listed, BROADCAST_DIGESTS), _digest() == F.col("_rejected"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs.select(_digest().alias("digest"), "text"), read(spark, folder, "benchmark"),
                                       id_column="digest")
    return _without(docs, leaks.select("doc_id"))


def drop_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passwords, keys or tokens."""
    _, ledger = secret_scan.scan_versions(docs, [])
    return _without(docs, ledger.where(F.size("spans") > 0).select("blob"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target proportions, each document as often as it is taken."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", drop_secrets),
    ("source mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
