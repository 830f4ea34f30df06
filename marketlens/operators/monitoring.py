"""Operational views over the keyed tables: quarantine, freshness, gaps and feed coverage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Asset classes that trade every calendar day; the others trade on weekdays.
EVERY_DAY_CLASSES = ("crypto",)


def rejects_by_reason(checked: DataFrame) -> DataFrame:
    """Rejected quote messages per reason and day of arrival (UTC); a message with several
    reasons counts once under each."""
    rejected = checked.where(F.size("reasons") > 0)
    return (rejected.select(F.to_date(F.date_format("timestamp", "yyyy-MM-dd")).alias("day"),
                            F.explode("reasons").alias("reason"))
            .groupBy("day", "reason").agg(F.count(F.lit(1)).alias("messages")))


def stale_quotes(latest: DataFrame, as_of=None, max_age: timedelta = timedelta(hours=24)) -> DataFrame:
    """Symbols whose latest quote time ``ts`` is older than ``max_age`` before ``as_of``
    (default: the newest quote of all symbols), with their age in seconds."""
    # The default reference time is a scalar subquery: computed once, then used as a constant.
    reference = latest.select(F.max("ts")).scalar() if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    aged = latest.withColumn("as_of", reference)
    age = F.timestamp_diff("SECOND", F.col("ts"), F.col("as_of"))
    return (aged.withColumn("age_seconds", age)
            .where(F.col("age_seconds") > int(max_age.total_seconds()))
            .select("symbol", "ts", "as_of", "age_seconds"))


def closed_days(notices: DataFrame) -> DataFrame:
    """(exchange, trade_date, holiday) of the dates whose latest notice says that the exchange is closed."""
    notice = F.struct("published_at", "status", "holiday")
    return (notices.groupBy("exchange", "trade_date").agg(F.max(notice).alias("current"))
            .where(F.col("current.status") == "closed").select("exchange", "trade_date", "current.holiday"))


def daily_bar_gaps(bars: DataFrame, universe: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Expected trading dates missing from each symbol's bars between its first and last bar:
    every day for asset classes that trade daily, weekdays for the others. Dates listed for a symbol in
    ``holidays(symbol, trade_date)`` are not expected."""
    spans = (bars.groupBy("symbol").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
             .join(universe.select("symbol", "asset_class"), "symbol", "left"))
    days = spans.select("symbol", "asset_class", F.explode(F.sequence("first", "last")).alias("trade_date"))
    every_day = F.col("asset_class").isin(*EVERY_DAY_CLASSES)
    expected = days.where(every_day | ~F.dayofweek("trade_date").isin(1, 7))
    known = bars.select("symbol", "trade_date")
    if holidays is not None:
        known = known.unionByName(holidays.select("symbol", "trade_date"))
    return expected.join(known, ["symbol", "trade_date"], "left_anti").select("symbol", "trade_date")


def articles_per_source(news: DataFrame) -> DataFrame:
    """Per feed source and category: articles stored, enriched and still pending."""
    enriched = F.col("metadata").isNotNull()
    return (news.groupBy("source", "category")
            .agg(F.count(F.lit(1)).alias("articles"), F.count(F.when(enriched, 1)).alias("enriched"),
                 F.count(F.when(~enriched, 1)).alias("pending")))
