"""The quote topic -> the quotes table, continuously; and the live market overview.

Each micro-batch is validated against the assets. Accepted messages are merged into the days of ts they touch
(last write by arrival, first ingest time kept); rejected ones are kept whole, with their reasons, until a retry
accepts them. The merge rule does not depend on order, so a replayed or re-cut batch leaves the same state.
Empty batches write nothing.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.operators import admin, decode, market, merge, validate
from marketlens.session import run_folder
from marketlens.sources.keyed import KeyedTables
from marketlens.sources.messages import ENVELOPE, MARKS, beyond_marks, high_water_marks, read_topics

ARRIVAL_TYPE = T.StructType([
    T.StructField("timestamp", T.TimestampType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("topic", T.StringType())])
STORED_QUOTES = T.StructType(schemas.QUOTES.fields + [T.StructField(merge.ARRIVAL, ARRIVAL_TYPE)])
QUARANTINE = T.StructType(schemas.MESSAGES.fields + [
    T.StructField("symbol", T.StringType()), T.StructField("quote_time", T.StringType()), T.StructField("reasons", T.ArrayType(T.StringType()))])
RENAMES = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("name", T.StringType())])
BATCH_LOG = T.StructType([T.StructField(name, T.LongType()) for name in ("batch_id", "messages", "accepted", "rows_written")])
OVERVIEW_STATE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("latest", T.StructType([
        T.StructField("ts", T.TimestampNTZType()), T.StructField(merge.ARRIVAL, ARRIVAL_TYPE),
        T.StructField("close", T.DecimalType(14, 4))]))])


def quote_day(df: DataFrame):
    """Partition of a quote row: the day of its UTC time."""
    return F.date_format(F.col("ts"), "yyyy-MM-dd")


def arrival_day(df: DataFrame):
    """Partition of a quarantined message: the day it arrived."""
    return F.date_format(F.col("timestamp"), "yyyy-MM-dd")


def batch_name(stream: str, batch_id: int | str) -> str:
    """Name of a micro-batch's own files: a replay overwrites them, another stream's batches do not.

    Batch numbers start at 0 with every new checkpoint, so the checkpoint's path is part of the name.
    """
    return f"{hashlib.sha256(stream.encode()).hexdigest()[:16]}-{batch_id}"


def _keep_once(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Quarantined messages, each once, with the reasons of the latest check."""
    position = ["topic", "partition", "offset"]
    return updates.dropDuplicates(position).unionByName(stored.join(updates.select(*position), position, "left_anti"))


class QuoteBatchWriter:
    """``foreachBatch`` function merging one micro-batch of quote messages into the stored tables.

    ``assets`` may be a function; it is called for every batch, so that quotes of assets added while the
    stream runs are accepted. Quotes of a renamed asset are accepted under its old and its new symbol.
    """

    table, rejects = "quotes", "quote_rejects"

    def __init__(self, tables: KeyedTables, assets: DataFrame | Callable[[], DataFrame], stream: str = "quotes"):
        self.tables, self.assets, self.stream = tables, assets, stream

    def __call__(self, batch: DataFrame, batch_id: int | str) -> None:
        if batch.isEmpty():
            return
        self._write(self._saved(self.check(batch)), batch_id)

    def _saved(self, checked: DataFrame) -> DataFrame:
        """The checked messages from files, which the next batch overwrites; accepted ones without their text.

        Spark splits files among tasks by size and reads only the columns that a step needs, so no task reads more in a
        larger batch. Cached messages would be read in the pieces in which they came, with all columns.
        """
        slim = checked.withColumns({name: F.when(F.size("reasons") > 0, F.col(name)) for name in ("key", "value")})
        place = batch_name(self.stream, "checked")
        self.tables.write_partition("checked_quotes", slim, place)
        return self.tables.read_partition("checked_quotes", slim.schema, place)

    def check(self, messages: DataFrame) -> DataFrame:
        """Messages with their quote fields, under stored symbols, and the reasons against them."""
        assets = self.assets() if callable(self.assets) else self.assets
        decoded = admin.stored_symbols(decode.decode_quote_fields(messages, "key", "value"), read_renames(self.tables.spark, self.tables.root))
        return validate.quote_checks(decoded, assets)

    def merge(self, checked: DataFrame) -> list[str]:
        """Add the accepted messages to the quotes table; returns the days they touch."""
        return self.tables.upsert(self.table, merge.quote_updates(checked), STORED_QUOTES, merge.upsert_quotes, quote_day)

    def _write(self, checked: DataFrame, batch_id: int | str) -> None:
        tag = batch_name(self.stream, batch_id)
        self.tables.upsert(self.rejects, checked.where(F.size("reasons") > 0).select(*QUARANTINE.fieldNames()), QUARANTINE, _keep_once, arrival_day)
        self.merge(checked)
        counts = checked.agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.size("reasons") == 0, 1)).alias("accepted"),
            F.count_distinct(F.when(F.size("reasons") == 0, F.struct("symbol", "ts"))).alias("rows_written"))
        self.tables.write_partition("quote_batches", counts.select(F.lit(batch_id).try_cast("long").alias("batch_id"), "*"), tag)
        self.tables.write_partition("quote_marks", high_water_marks(checked), tag)


def start_quote_ingestion(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                          assets: DataFrame | Callable[[], DataFrame],
                          available_now: bool = True, interval: str = "60 seconds",
                          bootstrap_servers: str | None = None, max_per_trigger: int | None = None,
                          writer_type: type[QuoteBatchWriter] = QuoteBatchWriter) -> StreamingQuery:
    """Start the quote ingestion stream from the earliest offset, resuming from ``checkpoint``.

    ``available_now`` drains the backlog in micro-batches and stops; otherwise the stream
    triggers every ``interval``. A ``writer_type`` of its own can keep further tables current.
    """
    stream = read_topics(spark, source, [schemas.QUOTE_TOPIC], True, bootstrap_servers, max_per_trigger)
    writer = (stream.writeStream.foreachBatch(writer_type(KeyedTables(spark, store_root), assets, stream=checkpoint))
              .option("checkpointLocation", checkpoint))
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return writer.trigger(**trigger).start()


def take_in_quotes(spark: SparkSession, source: str, store_root: str, checkpoint: str, assets: DataFrame | Callable[[], DataFrame],
                   max_per_trigger: int | None = None, writer_type: type[QuoteBatchWriter] = QuoteBatchWriter) -> None:
    """Take in all landed quote messages that are new, those of replaced topic files included."""
    start_quote_ingestion(spark, source, store_root, checkpoint, assets, max_per_trigger=max_per_trigger, writer_type=writer_type).awaitTermination()
    tables = KeyedTables(spark, store_root)
    missed = beyond_marks(read_topics(spark, source, [schemas.QUOTE_TOPIC], stream=False), tables.read("quote_marks", MARKS))
    writer_type(tables, assets, stream=checkpoint)(missed, uuid.uuid4().hex)


def read_renames(spark: SparkSession, store_root: str) -> DataFrame:
    """Renamed assets: the symbol in the stored tables and the present one."""
    return KeyedTables(spark, store_root).read("renames", RENAMES)


def read_quotes(spark: SparkSession, store_root: str) -> DataFrame:
    """The quotes table under the assets' present symbols."""
    rows = KeyedTables(spark, store_root).read("quotes", STORED_QUOTES).select(*schemas.QUOTES.fieldNames())
    return admin.current_symbols(rows, read_renames(spark, store_root))


def retry_quarantined_quotes(spark: SparkSession, store_root: str, assets: DataFrame | Callable[[], DataFrame]) -> DataFrame:
    """Move quarantined messages that are acceptable by now into the quotes table.

    One row per symbol with a recovered message: ``symbol, messages, quotes, first_arrival``, where ``quotes`` counts
    the symbol's rows in the table. The quarantine keeps the others with the reasons that still hold. Quotes are merged
    before their messages leave, so a retry that fails midway can be run again; a second one recovers nothing.
    """
    tables = KeyedTables(spark, store_root)
    writer = QuoteBatchWriter(tables, assets)
    held = tables.read(writer.rejects, QUARANTINE)
    checked = writer.check(held.select(*ENVELOPE)).checkpoint()
    recovered = checked.where(F.size("reasons") == 0)
    writer.merge(recovered)
    if not recovered.isEmpty():
        tables.replace(writer.rejects, checked.where(F.size("reasons") > 0).select(*QUARANTINE.fieldNames()), arrival_day)
    counts = admin.current_symbols(recovered, read_renames(spark, store_root)).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_arrival"))
    quotes = read_quotes(spark, store_root).groupBy("symbol").agg(F.count(F.lit(1)).alias("quotes"))
    return counts.join(quotes, "symbol").select("symbol", "messages", "quotes", "first_arrival")


def read_batch_log(spark: SparkSession, store_root: str) -> DataFrame:
    """Per micro-batch counts written by the quote stream; no number for messages of replaced files."""
    return KeyedTables(spark, store_root).read("quote_batches", BATCH_LOG)


def ingest_quote_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the quote topic of ``folder`` through the streaming job into a fresh store
    under the shared folder, and return the resulting quotes table."""
    from marketlens.plans.assets import known_symbols
    run = run_folder(spark, "quotes")
    # The dimension is static for the run: computed once, not once per micro-batch.
    assets = known_symbols(spark, folder).cache()
    start_quote_ingestion(spark, f"{folder.rstrip('/')}/quote_messages.parquet", f"{run}/tables", f"{run}/checkpoint", assets).awaitTermination()
    assets.unpersist()
    return read_quotes(spark, f"{run}/tables")


# ---------------------------------------------------------------- live overview

def latest_accepted(stream: DataFrame, assets: DataFrame) -> DataFrame:
    """Streaming aggregation: per symbol, the accepted quote greatest in (ts, arrival).

    The state holds one row per symbol. A late message for an older ts, or a revision that
    arrived earlier, never wins, and a revision of the latest ts replaces its close.
    """
    checked = validate.quote_checks(decode.decode_quote_fields(stream), assets)
    accepted = merge.quote_updates(checked)
    return (accepted.groupBy("symbol")
            .agg(F.max(F.struct("ts", merge.ARRIVAL, "close")).alias("latest")))


class OverviewBatchWriter:
    """``foreachBatch`` function folding updated symbols into the overview state table."""

    table = "overview_state"

    def __init__(self, tables: KeyedTables):
        self.tables = tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        greatest = lambda stored, new: stored.unionByName(new).groupBy("symbol").agg(F.max("latest").alias("latest"))
        updates = batch.select("symbol", "latest").persist()
        try:
            self.tables.upsert(self.table, updates, OVERVIEW_STATE, greatest)
        finally:
            updates.unpersist()


def start_live_overview(spark: SparkSession, source: str, store_root: str, checkpoint: str, assets: DataFrame,
                        available_now: bool = True, interval: str = "60 seconds",
                        bootstrap_servers: str | None = None, max_per_trigger: int | None = None) -> StreamingQuery:
    """Start the live overview stream: per symbol, the latest accepted quote kept in streaming state."""
    stream = read_topics(spark, source, [schemas.QUOTE_TOPIC], True, bootstrap_servers, max_per_trigger)
    writer = (latest_accepted(stream, assets).writeStream.outputMode("update")
              .foreachBatch(OverviewBatchWriter(KeyedTables(spark, store_root)))
              .option("checkpointLocation", checkpoint))
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return writer.trigger(**trigger).start()


def read_overview(spark: SparkSession, store_root: str, assets: DataFrame) -> DataFrame:
    """The maintained overview joined with asset names and types, in display order."""
    state = KeyedTables(spark, store_root).read("overview_state", OVERVIEW_STATE)
    latest = state.select("symbol", F.col("latest.ts").alias("ts"), F.col("latest.close").alias("close"))
    return (assets.select("symbol", "name", "type").join(latest, "symbol")
            .select("symbol", "name", "type", "close", "ts")
            .orderBy(*market.display_order("type"), *market.display_order("symbol")))


def live_market_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live overview stream over the quote topic of ``folder`` until drained and
    return the maintained overview."""
    from marketlens.plans.assets import load_assets
    run = run_folder(spark, "overview")
    assets = load_assets(spark, folder).cache()
    query = start_live_overview(spark, f"{folder.rstrip('/')}/quote_messages.parquet", f"{run}/tables",
                                f"{run}/checkpoint", assets)
    query.awaitTermination()
    return read_overview(spark, f"{run}/tables", assets)
