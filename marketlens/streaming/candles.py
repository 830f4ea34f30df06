"""Hourly candles kept current from the quote stream.

Each micro-batch first merges its quotes into the quotes table. The candles of the days it touches are then
worked out anew from that table. So revisions replace earlier values, and replayed or re-cut batches change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.operators import admin
from marketlens.plans.assets import known_symbols
from marketlens.session import run_folder
from marketlens.sources.keyed import KeyedTables
from marketlens.streaming.quotes import STORED_QUOTES, QuoteBatchWriter, read_renames, start_quote_ingestion

STORED_CANDLES = T.StructType([*(schemas.QUOTES[name] for name in ("symbol", "open", "high", "low", "close")),
                               T.StructField("hour_start", T.TimestampNTZType()), T.StructField("volume", T.DecimalType(38, 0)),
                               T.StructField("quotes", T.LongType())])


def hour_start(ts: Column) -> Column:
    """A time in whole seconds cut to its full hour."""
    return F.timestamp_add("SECOND", -(F.minute(ts) * 60 + F.second(ts)), ts)


def hourly_candles(quotes: DataFrame) -> DataFrame:
    """One candle per symbol and hour that has a quote; ``quotes`` holds each (symbol, ts) once."""
    when = lambda price: F.when(F.col(price).isNotNull(), F.col("ts"))
    return quotes.groupBy("symbol", hour_start(F.col("ts")).alias("hour_start")).agg(
        F.min_by("open", when("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", when("close")).alias("close"),
        F.sum(F.col("volume").cast("decimal(20,0)")).cast("decimal(38,0)").alias("volume"),
        F.count(F.lit(1)).alias("quotes"))


def _day(candles: DataFrame) -> Column:
    return F.date_format("hour_start", "yyyy-MM-dd")


class CandleBatchWriter(QuoteBatchWriter):
    """Merges a micro-batch into the quotes table and works out the candles of the days it touches anew."""

    def merge(self, checked: DataFrame) -> list[str]:
        days = super().merge(checked)
        if days:
            self.tables.replace_partitions("hourly_candles", hourly_candles(self.tables.read(self.table, STORED_QUOTES, days)), _day)
        return days


def read_candles(spark: SparkSession, store_root: str) -> DataFrame:
    """The current candle of every symbol and hour, under the assets' present symbols."""
    rows = KeyedTables(spark, store_root).read("hourly_candles", STORED_CANDLES)
    return admin.current_symbols(rows, read_renames(spark, store_root))


def ingest_hourly_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the quote topic of ``folder`` through the stream into a new store and return its candles."""
    run = run_folder(spark, "candles")
    known = known_symbols(spark, folder).cache()
    start_quote_ingestion(spark, f"{folder.rstrip('/')}/quote_messages.parquet", f"{run}/tables", f"{run}/checkpoint",
                          known, writer_type=CandleBatchWriter).awaitTermination()
    known.unpersist()
    return read_candles(spark, f"{run}/tables").select("symbol", "hour_start", "open", "high", "low", "close", "volume", "quotes")
