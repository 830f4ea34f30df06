"""Both news topics -> the news table keyed by link, continuously.

Messages that are not a JSON object with a string link are quarantined. Accepted ones are merged into the hash
buckets of their links, where the last arrival wins. Enrichment lies in a table of its own, which readers join, so
an edited article keeps its labels and labelling a few articles never rewrites the news. Replays change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.operators import decode, merge
from marketlens.session import run_folder
from marketlens.sources.keyed import KeyedTables
from marketlens.sources.messages import MARKS, beyond_marks, high_water_marks, read_topics
from marketlens.streaming.quotes import ARRIVAL_TYPE, batch_name

BUCKETS = 64
METADATA_TYPE = T.StructType([
    T.StructField("event_type", T.StringType()), T.StructField("impact", T.StringType()),
    T.StructField("entities", T.ArrayType(T.StringType())), T.StructField("location", T.StringType()),
    T.StructField("summary", T.StringType())])
STORED_NEWS = T.StructType(schemas.NEWS.fields + [T.StructField(merge.ARRIVAL, ARRIVAL_TYPE)])
#: One row per article that a run took; without metadata where no reply was usable.
ENRICHMENT = T.StructType([
    T.StructField("link", T.StringType()), T.StructField("metadata", METADATA_TYPE), T.StructField("metadata_json", T.StringType()),
    T.StructField("symbols", T.ArrayType(T.StringType())), T.StructField("enriched_at", T.TimestampType()), T.StructField("run", T.IntegerType())])


def link_bucket(df: DataFrame):
    """Partition of a news row: a hash bucket of its link."""
    return F.pmod(F.xxhash64("link"), F.lit(BUCKETS)).cast("string")


class NewsBatchWriter:
    """``foreachBatch`` function merging one micro-batch of article messages into the stored tables."""

    def __init__(self, tables: KeyedTables, stream: str = "news"):
        self.tables, self.stream = tables, stream

    def __call__(self, batch: DataFrame, batch_id: int | str) -> None:
        if batch.isEmpty():
            return
        tag = batch_name(self.stream, batch_id)
        decoded = decode.news_fields(batch).persist()
        try:
            self.tables.write_partition("news_rejects", decoded.where(~F.col("link_is_text")).select(
                "topic", "partition", "offset", "ingested_at", "is_object", "link"), tag)
            self.tables.upsert("news", merge.news_updates(decoded), STORED_NEWS, merge.upsert_news, link_bucket)
            self.tables.write_partition("news_marks", high_water_marks(decoded), tag)
        finally:
            decoded.unpersist()


def start_news_ingestion(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                         available_now: bool = True, interval: str = "60 seconds",
                         bootstrap_servers: str | None = None, max_per_trigger: int | None = None) -> StreamingQuery:
    """Start the news stream over both topics from the earliest offset; ``available_now``
    stops once the backlog is drained."""
    stream = read_topics(spark, source, list(schemas.NEWS_CATEGORIES), True, bootstrap_servers, max_per_trigger)
    writer = (stream.writeStream.foreachBatch(NewsBatchWriter(KeyedTables(spark, store_root), stream=checkpoint))
              .option("checkpointLocation", checkpoint))
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return writer.trigger(**trigger).start()


def take_in_news(spark: SparkSession, source: str, store_root: str, checkpoint: str) -> None:
    """Take in all landed article messages that are new, those of replaced topic files included."""
    start_news_ingestion(spark, source, store_root, checkpoint).awaitTermination()
    tables = KeyedTables(spark, store_root)
    missed = beyond_marks(read_topics(spark, source, list(schemas.NEWS_CATEGORIES), stream=False), tables.read("news_marks", MARKS))
    NewsBatchWriter(tables, checkpoint)(missed, uuid.uuid4().hex)


def read_enrichment(spark: SparkSession, store_root: str) -> DataFrame:
    """Every article that a run took, enriched or not."""
    return KeyedTables(spark, store_root).read("enrichment", ENRICHMENT)


def read_news(spark: SparkSession, store_root: str) -> DataFrame:
    """The news table with each article's enrichment, null where there is none."""
    enriched = read_enrichment(spark, store_root).where(F.col("metadata").isNotNull()).drop("run")
    return KeyedTables(spark, store_root).read("news", STORED_NEWS).join(enriched, "link", "left")


def ingest_news_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Drain both news topics of ``folder`` through the streaming job into a fresh store under
    the shared folder, and return the resulting news table."""
    run = run_folder(spark, "news")
    query = start_news_ingestion(spark, f"{folder.rstrip('/')}/news_messages.parquet", f"{run}/tables",
                                 f"{run}/checkpoint")
    query.awaitTermination()
    return read_news(spark, f"{run}/tables").select(*schemas.NEWS.fieldNames())
