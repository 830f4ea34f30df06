"""Named corpus jobs over a folder of input tables, with their production settings.

Each takes ``(spark, folder)`` and reads whole tables: ``documents``, ``labels``, ``pages``,
``benchmark`` and ``embeddings``. Digest columns make large results comparable between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (decontamination, embeddings, licenses, mixing, personal_data, quality, secret_scan, sharding, simhash,
                            urls, warc, whitening)
from marketlens.session import run_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record and report what reading the archive gives back."""
    archive = run_folder(spark, "warc-archive")
    warc.write_archive(read(spark, folder, "pages"), archive)
    records = warc.read_archive(spark, archive)
    return records.select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
                          F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to")


def scan_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Passwords, access keys and long hex strings in every document, with their places.

    ``ledger`` names a lasting folder; later runs with it scan only texts that are new. Without it, a run starts a new one.
    """
    paths = secret_scan.scan_new_versions(read(spark, folder, "documents"), ["doc_id"], ledger or run_folder(spark, "secrets"))
    found = F.col("findings")
    return paths.select("doc_id", *[_count(found, rule.kind) for rule in secret_scan.RULES],
                        F.sha2(_joined(found), 256).alias("base_sha256"), _joined(found).alias("spans"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page is allowed, by rule or by the fitted model."""
    return urls.judge_urls(read(spark, folder, "pages"), urls.labelled_urls(spark))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document; a fifth of the ids is held out from fitting."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.learn_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score_quality(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, by SimHash over four-word shingles."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle=4, max_bits=4)


def license_passages(spark: SparkSession, folder: str) -> DataFrame:
    """License notices and texts in every document, with their places."""
    return licenses.find_licenses(read(spark, folder, "documents"))


def scan_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document, with their places."""
    found = personal_data.find_personal_data(read(spark, folder, "documents"))
    base = F.col("spans")
    order = F.array(*map(F.lit, personal_data.KINDS))
    ranked = F.transform(F.concat("spans", "added"), lambda s: F.struct(
        s["start"], F.array_position(order, s["kind"]).alias("rank"), s["end"], s["kind"]))
    return found.select("doc_id", *[_count(base, kind) for kind in personal_data.KINDS],
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.sort_array(ranked)).alias("spans"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95 or more."""
    return embeddings.near_duplicate_vectors(read(spark, folder, "embeddings"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document enter a mix of sources with weights 1, 2 and 3 in turn."""
    mix = mixing.mix_sources(read(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whitening.whiten(read(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight equal shards, and its shard if a ninth is added.

    The law ``key`` holds: id and shards alone decide, and a new shard takes documents only into itself.
    """
    tree = sharding.even_tree(8)
    return sharding.shard_documents(read(spark, folder, "documents"), tree, sharding.grown(tree)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
