"""Daily indicators for the days whose daily bar isn't there yet, kept current from the quote stream.

The last quote of a day stands in for the missing bar's close. Each micro-batch first merges its quotes into the quotes
table, then works out the closes of the days it touches anew, and from these the indicators of its symbols. So late and
revised quotes count, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.operators import measures
from marketlens.plans.assets import known_symbols
from marketlens.plans.daily import backfill_daily_bars
from marketlens.plans.inputs import table
from marketlens.session import run_folder
from marketlens.sources.keyed import KeyedTables
from marketlens.streaming.quotes import STORED_QUOTES, QuoteBatchWriter, start_quote_ingestion

#: Rows before a day on which its indicators depend.
ROWS_BEFORE = 50
BUCKETS = 32
CLOSES = T.StructType([schemas.DAILY_BARS[name] for name in ("symbol", "trade_date", "close")])
LIVE = T.StructType([schemas.MEASURES[name] for name in ("symbol", "trade_date")] + [schemas.DAILY_BARS["close"]] + [
    schemas.MEASURES[name] for name in ("log_return", "volatility_30", "sma_20", "sma_50", "trend")])


def recent_bars(daily_bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Every tracked symbol's last daily bars, and one row without a date for a symbol that has none."""
    newest = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("trade_date")))
    last = daily_bars.select(*CLOSES.fieldNames(), newest.alias("_n")).where(F.col("_n") <= ROWS_BEFORE).drop("_n")
    return universe.select("symbol").distinct().join(last, "symbol", "left")


def day_closes(quotes: DataFrame) -> DataFrame:
    """The close of each symbol's latest quote that has one, per UTC date."""
    return quotes.where(F.col("close").isNotNull()).groupBy("symbol", F.to_date("ts").alias("trade_date")).agg(F.max_by("close", "ts").alias("close"))


def provisional_measures(bars: DataFrame, closes: DataFrame) -> DataFrame:
    """Indicators of the dates in ``closes`` after each symbol's last daily bar, by the rules of the stored measures.

    ``bars`` comes from ``recent_bars``; symbols that it lacks are left out.
    """
    last = bars.groupBy("symbol").agg(F.max("trade_date").alias("_last"))
    new = closes.join(last, "symbol").where(F.col("_last").isNull() | (F.col("trade_date") > F.col("_last"))).drop("_last")
    series = bars.where(F.col("trade_date").isNotNull()).join(new.select("symbol").distinct(), "symbol", "left_semi").unionByName(new)
    found = measures.compute_measures(series.withColumn("volume", F.lit(None).cast("long")))
    return found.join(new, ["symbol", "trade_date"]).select(*LIVE.fieldNames())


def _day(df: DataFrame):
    return F.date_format("trade_date", "yyyy-MM-dd")


def _bucket(df: DataFrame):
    return F.pmod(F.xxhash64("symbol"), F.lit(BUCKETS)).cast("string")


class MeasuresBatchWriter(QuoteBatchWriter):
    """Merges a micro-batch into the quotes table and works out its symbols' provisional indicators anew."""

    bars: DataFrame

    def merge(self, checked: DataFrame) -> list[str]:
        days = super().merge(checked)
        if days:
            # Rows without a symbol or date keep a partition replaceable when its last other row goes.
            marks = self.tables.spark.createDataFrame([(day,) for day in days], "day string").select(F.to_date("day").alias("trade_date"))
            closes = day_closes(self.tables.read(self.table, STORED_QUOTES, days))
            self.tables.replace_partitions("day_closes", closes.unionByName(marks, allowMissingColumns=True).select(*CLOSES.fieldNames()), _day)
            self.tables.upsert("live_measures", checked.where(F.size("reasons") == 0).select("symbol").distinct(), LIVE, self._renewed, _bucket)
        return days

    def _renewed(self, stored: DataFrame, symbols: DataFrame) -> DataFrame:
        closes = self.tables.read("day_closes", CLOSES).join(symbols, "symbol", "left_semi")
        renewed = provisional_measures(self.bars, closes).unionByName(symbols, allowMissingColumns=True)
        return stored.join(symbols, "symbol", "left_anti").unionByName(renewed)


def writer_with(bars: DataFrame) -> type[MeasuresBatchWriter]:
    """The batch writer for a stream whose days follow on ``bars``."""
    return type("MeasuresAfterBarsWriter", (MeasuresBatchWriter,), {"bars": bars})


def read_live_measures(spark: SparkSession, store_root: str) -> DataFrame:
    """The current provisional indicators."""
    return KeyedTables(spark, store_root).read("live_measures", LIVE).where(F.col("trade_date").isNotNull())


def live_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the quote topic of ``folder`` through the stream into a new store and return its provisional indicators."""
    run = run_folder(spark, "live-measures")
    known = known_symbols(spark, folder).cache()
    bars = recent_bars(backfill_daily_bars(spark, folder), table(spark, folder, "universe")).cache()
    start_quote_ingestion(spark, f"{folder.rstrip('/')}/quote_messages.parquet", f"{run}/tables", f"{run}/checkpoint", known,
                          writer_type=writer_with(bars)).awaitTermination()
    known.unpersist()
    bars.unpersist()
    return read_live_measures(spark, f"{run}/tables")
