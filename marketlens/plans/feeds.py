"""Feed bodies -> capped, routed articles on the news topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import feeds as feed_ops
from marketlens.plans.inputs import table
from marketlens.session import run_folder
from marketlens.sources import feeds as feed_source
from marketlens.sources.messages import publish_records

ENTRIES_PER_FETCH = 10
ARTICLE_FIELDS = ["source", "title", "summary", "link", "published"]


def parse_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of every parsed feed fetch, uncapped, in document order."""
    return feed_source.parse_feeds(table(spark, folder, "feed_docs"))


def cap_per_feed(spark: SparkSession, folder: str, n: int = ENTRIES_PER_FETCH) -> DataFrame:
    """Entries among the first ``n`` of their fetch in document order."""
    return feed_ops.cap_per_feed(parse_feeds(spark, folder), n)


def route_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Capped entries with the topic of their registered feed; other feeds dropped."""
    return feed_ops.route_articles(cap_per_feed(spark, folder), table(spark, folder, "feeds"))


def publish_feed_articles(spark: SparkSession, folder: str, location: str | None = None,
                          bootstrap_servers: str | None = None) -> DataFrame:
    """Publish each routed article as a JSON message on its topic, and return the articles.

    The messages go to Kafka with ``bootstrap_servers``, else to ``location`` or a new run folder.
    """
    routed = route_articles(spark, folder)
    publish_records(routed, "topic", ARTICLE_FIELDS, location or run_folder(spark, "published-articles"), bootstrap_servers)
    return routed


def feed_entry_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed URL: fetches, parsed fetches, entries found and entries kept."""
    docs = feed_source.parse_feed_docs(table(spark, folder, "feed_docs"))
    return feed_ops.feed_entry_counts(docs, table(spark, folder, "feeds"), ENTRIES_PER_FETCH)
