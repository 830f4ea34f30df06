"""Operational reports: the quote quarantine, quote freshness, bar gaps and feed coverage."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import market, merge, monitoring
from marketlens.plans.assets import load_assets
from marketlens.plans.daily import backfill_daily_bars
from marketlens.plans.inputs import table
from marketlens.plans.news import enriched_news
from marketlens.plans.quotes import checked_quotes


def quote_rejects_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected quote messages per reason and day of arrival."""
    return monitoring.rejects_by_reason(checked_quotes(spark, folder))


def stale_quotes(spark: SparkSession, folder: str, as_of: datetime | None = None,
                 max_age: timedelta = timedelta(hours=24)) -> DataFrame:
    """Assets whose latest accepted quote is older than ``max_age`` before ``as_of`` (default:
    the newest accepted quote of any asset)."""
    latest = market.latest_accepted_quotes(merge.quote_updates(checked_quotes(spark, folder)))
    return monitoring.stale_quotes(latest.select("symbol", "ts"), as_of, max_age)


def exchange_calendars(spark: SparkSession, folder: str) -> DataFrame:
    """Trading holidays of each exchange, from the latest notice of each date."""
    return monitoring.closed_days(table(spark, folder, "exchange_notices"))


def daily_bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Expected trading dates missing from each symbol's daily bars, holidays of its exchange left out."""
    holidays = load_assets(spark, folder).select("symbol", "exchange").join(exchange_calendars(spark, folder), "exchange")
    return monitoring.daily_bar_gaps(backfill_daily_bars(spark, folder), table(spark, folder, "universe"), holidays)


def news_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Stored, enriched and pending articles per feed source and category."""
    return monitoring.articles_per_source(enriched_news(spark, folder))
