"""Alerts for prices that moved unusually far from the asset's last daily close, kept current from the quote stream.

Each micro-batch first merges its quotes into the quotes table. The alerts of the days it touches are then worked
out anew from that table, so late quotes count and a revision that brings a price back removes its alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.plans.assets import known_symbols
from marketlens.plans.daily import backfill_daily_bars, compute_daily_measures
from marketlens.session import run_folder
from marketlens.sources.keyed import KeyedTables
from marketlens.streaming.quotes import STORED_QUOTES, QuoteBatchWriter, quote_day, start_quote_ingestion

#: A move counts as unusual beyond so many times the asset's daily volatility.
FACTOR = 3.0
ALERTS = T.StructType([
    schemas.QUOTES["symbol"], schemas.QUOTES["ts"], schemas.QUOTES["close"], T.StructField("bar_date", T.DateType()),
    T.StructField("bar_close", T.DecimalType(14, 4)), schemas.MEASURES["volatility_30"], T.StructField("move", T.DoubleType())])


def reference_bars(daily_bars: DataFrame, measures: DataFrame) -> DataFrame:
    """Daily bars with a positive close, their volatility, and ``until``, the last day that they are the latest bar of."""
    following = F.lead("trade_date").over(Window.partitionBy("symbol").orderBy("trade_date"))
    priced = daily_bars.where(F.col("close") > 0).select("symbol", "trade_date", F.col("close").alias("bar_close"), following.alias("until"))
    return (priced.join(measures.select("symbol", "trade_date", "volatility_30"), ["symbol", "trade_date"], "left")
            .withColumnRenamed("trade_date", "bar_date"))


def price_moves(quotes: DataFrame, references: DataFrame, factor: float = FACTOR) -> DataFrame:
    """Quotes whose log move from the latest earlier bar is greater than ``factor`` times that bar's volatility.

    Bars are first joined to the days of each symbol, of which there are few; quotes then join on symbol and day, so
    a heavily traded symbol costs one row per quote. Without an earlier bar or its volatility there is no alert.
    """
    priced = quotes.where(F.col("close") > 0).select("symbol", "ts", "close", F.to_date("ts").alias("day"))
    days = priced.select("symbol", "day").distinct()
    latest = days.join(references, "symbol").where((F.col("day") > F.col("bar_date")) & (F.col("until").isNull() | (F.col("day") <= F.col("until"))))
    moved = priced.join(latest, ["symbol", "day"]).withColumn("move", F.ln(F.col("close").cast("double") / F.col("bar_close").cast("double")))
    return moved.where(F.abs("move") > factor * F.col("volatility_30").cast("double")).select(*ALERTS.fieldNames())


class AlertBatchWriter(QuoteBatchWriter):
    """Merges a micro-batch into the quotes table and works out the alerts of the days it touches anew."""

    references: DataFrame
    factor = FACTOR

    def merge(self, checked: DataFrame) -> list[str]:
        days = super().merge(checked)
        if days:
            alerts = price_moves(self.tables.read(self.table, STORED_QUOTES, days), self.references, self.factor)
            # A row without a symbol for each day, so that a day is also replaced when its last alert goes.
            marks = self.tables.spark.createDataFrame([(day,) for day in days], "day string").select(
                F.col("day").cast("timestamp_ntz").alias("ts"))
            self.tables.replace_partitions("price_alerts", alerts.unionByName(marks, allowMissingColumns=True), quote_day)
        return days


def writer_with(references: DataFrame, factor: float = FACTOR) -> type[AlertBatchWriter]:
    """The batch writer for a stream whose quotes are compared with ``references``."""
    return type("ReferencedAlertWriter", (AlertBatchWriter,), {"references": references, "factor": factor})


def read_alerts(spark: SparkSession, store_root: str) -> DataFrame:
    """The current alerts."""
    return KeyedTables(spark, store_root).read("price_alerts", ALERTS).where(F.col("symbol").isNotNull())


def price_move_alerts(spark: SparkSession, folder: str, factor: float = FACTOR) -> DataFrame:
    """Drain the quote topic of ``folder`` through the stream into a new store and return its alerts."""
    run = run_folder(spark, "alerts")
    known = known_symbols(spark, folder).cache()
    references = reference_bars(backfill_daily_bars(spark, folder), compute_daily_measures(spark, folder)).cache()
    start_quote_ingestion(spark, f"{folder.rstrip('/')}/quote_messages.parquet", f"{run}/tables", f"{run}/checkpoint", known,
                          writer_type=writer_with(references, factor)).awaitTermination()
    known.unpersist()
    references.unpersist()
    return read_alerts(spark, f"{run}/tables")
