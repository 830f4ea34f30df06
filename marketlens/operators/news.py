"""News queries: the pending set, the display feed, its filter and facets, and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEED_COLUMNS = ("title", "category", "event_type", "impact", "location", "symbols", "link")


def pending_news(news: DataFrame, limit: int | None = 20) -> DataFrame:
    """Up to ``limit`` articles without metadata with the smallest links (code-point order);
    ``limit=None`` takes them all. A top-k keeps only k rows per partition before merging."""
    pending = news.where(F.col("metadata").isNull()) if "metadata" in news.columns else news
    ordered = pending.select("link", "title", "summary").orderBy("link")
    return ordered if limit is None else ordered.limit(limit)


def news_feed(news: DataFrame) -> DataFrame:
    """Enriched articles flattened for display; symbols joined with ', '; NULL becomes ''."""
    blank = F.lit("")
    return (news.where(F.col("metadata").isNotNull())
            .select(F.coalesce("title", blank).alias("title"),
                    F.coalesce("category", blank).alias("category"),
                    F.coalesce("metadata.event_type", blank).alias("event_type"),
                    F.coalesce("metadata.impact", blank).alias("impact"),
                    F.coalesce("metadata.location", blank).alias("location"),
                    F.coalesce(F.array_join("symbols", ", "), blank).alias("symbols"),
                    F.coalesce("link", blank).alias("link")))


def filter_news(feed: DataFrame, event_types: list[str] | None = None, impacts: list[str] | None = None) -> DataFrame:
    """Rows whose event_type is in ``event_types`` and whose impact is in ``impacts``; an empty
    or missing list does not filter. Comparison is exact."""
    out = feed
    if event_types:
        out = out.where(F.col("event_type").isin(list(event_types)))
    if impacts:
        out = out.where(F.col("impact").isin(list(impacts)))
    return out


def news_facets(feed: DataFrame) -> DataFrame:
    """Distinct (facet, value) pairs for the event_type and impact filters."""
    return (feed.select(F.explode(F.array(
                F.struct(F.lit("event_type").alias("facet"), F.col("event_type").alias("value")),
                F.struct(F.lit("impact").alias("facet"), F.col("impact").alias("value")))).alias("f"))
            .select("f.facet", "f.value").distinct().orderBy("facet", "value"))


def filtered_count(feed: DataFrame, event_types: list[str] | None, impacts: list[str] | None) -> DataFrame:
    """One row: articles kept by the filter, and the total before filtering, in one scan."""
    keep = F.lit(True)
    if event_types:
        keep = keep & F.col("event_type").isin(list(event_types))
    if impacts:
        keep = keep & F.col("impact").isin(list(impacts))
    return feed.agg(F.count(F.when(keep, 1)).alias("articles"), F.count(F.lit(1)).alias("total"))


def symbol_impact_counts(news: DataFrame) -> DataFrame:
    """Enriched articles per (linked symbol, impact); an article counts once per symbol."""
    return (news.where(F.col("metadata").isNotNull())
            .select("link", F.col("metadata.impact").alias("impact"), F.explode(F.array_distinct("symbols")).alias("symbol"))
            .groupBy("symbol", "impact").agg(F.count(F.lit(1)).alias("articles")))
