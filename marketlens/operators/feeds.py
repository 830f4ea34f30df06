"""Capping and routing of parsed feed entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTRY_COLUMNS = ("feed_url", "fetched_at", "position", "source", "title", "summary", "link", "published")


def cap_per_feed(entries: DataFrame, n: int = 10) -> DataFrame:
    """Entries among the first ``n`` of their fetch in document order (position below n)."""
    return entries.where(F.col("position") < n)


def route_articles(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Entries with the topic of their registered feed (exact feed_url); entries of
    unregistered feeds are dropped. The feed registry is a small configuration table."""
    return (entries.join(feeds.select("feed_url", "topic"), "feed_url")
            .select("topic", *ENTRY_COLUMNS))


def feed_entry_counts(docs: DataFrame, feeds: DataFrame, n: int = 10) -> DataFrame:
    """Per feed_url of the fetches: topic, fetches, parsed fetches, entries, and entries kept
    after the per-fetch cap."""
    size = F.when(F.col("parsed"), F.size("entries")).otherwise(F.lit(0))
    per_feed = (docs.groupBy("feed_url")
                .agg(F.count(F.lit(1)).alias("fetches"),
                     F.count(F.when(F.col("parsed"), 1)).alias("parsed"),
                     F.sum(size).cast("long").alias("entries"),
                     F.sum(F.least(size, F.lit(n))).cast("long").alias("kept")))
    return (per_feed.join(feeds.select("feed_url", "topic"), "feed_url", "left")
            .select("feed_url", "topic", "fetches", "parsed", "entries", "kept"))
