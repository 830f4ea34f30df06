"""Topics: reading message envelopes and publishing rows as JSON messages.

A topic is read from Kafka when ``bootstrap_servers`` is given, otherwise from Parquet files
with the broker's envelope columns (topic, partition, offset, timestamp, key, value), so
the same jobs run on landed topic dumps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens import schemas

#: Messages of a Kafka micro-batch, over all partitions, unless the caller says otherwise.
KAFKA_BATCH = 5_000_000
MARKS = StructType([schemas.MESSAGES[name] for name in ("topic", "partition", "offset")])
ENVELOPE = ("topic", "partition", "offset", "timestamp", "key", "value")


def _file_path(location: str) -> str:
    # A file stream watches a folder or a glob; a single file is read through a glob on itself.
    if location.endswith(".parquet") and "*" not in location and "[" not in location:
        return location[:-1] + "[t]"
    return location


def read_topics(spark: SparkSession, location: str, topics: list[str], stream: bool = True,
                bootstrap_servers: str | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """Envelopes of ``topics``, from the earliest offset on a first run.

    ``max_per_trigger`` bounds a micro-batch: so many messages of Kafka, ``KAFKA_BATCH`` by default, or so many
    landed files.
    """
    if bootstrap_servers:
        reader = (spark.readStream if stream else spark.read).format("kafka")
        return reader.options(**kafka_options(bootstrap_servers, topics, stream, max_per_trigger)).load().select(*ENVELOPE)
    if stream:
        reader = spark.readStream.schema(schemas.MESSAGES)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        df = reader.parquet(_file_path(location))
    else:
        df = spark.read.schema(schemas.MESSAGES).parquet(location)
    return df.where(F.col("topic").isin(list(topics))).select(*ENVELOPE)


def kafka_options(bootstrap_servers: str, topics: list[str], stream: bool = True, max_per_trigger: int | None = None) -> dict[str, str]:
    """Reader options: all topics from the earliest offset, a backlog in several micro-batches."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": ",".join(topics), "startingOffsets": "earliest"}
    return options | ({"maxOffsetsPerTrigger": str(max_per_trigger or KAFKA_BATCH)} if stream else {})


def high_water_marks(messages: DataFrame) -> DataFrame:
    """The greatest offset of each topic partition: ``topic, partition, offset``."""
    return messages.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))


def beyond_marks(messages: DataFrame, marks: DataFrame) -> DataFrame:
    """Messages behind the greatest offset taken in so far of their topic partition; all of a new partition.

    A file stream never reopens a file it has read. If a landed dump is replaced by a longer one of the same name,
    its new messages are found here.
    """
    taken = high_water_marks(marks).withColumnRenamed("offset", "_taken")
    return (messages.join(taken, ["topic", "partition"], "left")
            .where(F.col("_taken").isNull() | (F.col("offset") > F.col("_taken"))).select(*ENVELOPE))


def json_value(columns: list[str]) -> Column:
    """Row as UTF-8 JSON: non-ASCII characters kept, NULL fields written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def publish_records(df: DataFrame, topic: Column | str, columns: list[str], location: str,
                    bootstrap_servers: str | None = None) -> None:
    """Send each row as one JSON message, without a key, to its topic.

    With ``bootstrap_servers`` the messages go to Kafka; otherwise to JSON-lines files in one
    folder per topic under ``location``.
    """
    topic_col = F.col(topic) if isinstance(topic, str) else topic
    messages = df.select(topic_col.alias("topic"), json_value(columns).alias("value"))
    if bootstrap_servers:
        (messages.select("topic", F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())
        return
    messages.write.mode("append").partitionBy("topic").text(location)
