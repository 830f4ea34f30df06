"""Jobs that keep tables in a store and return what the store then holds.

``root`` names a lasting store: a later run continues it, and running a job again on the same input
changes nothing. Without it each run starts an empty store under the shared folder.
"""

from __future__ import annotations

from datetime import datetime

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import enrich, market
from marketlens.operators import news as news_views
from marketlens.plans import jobs, news
from marketlens.plans.inputs import table
from marketlens.session import run_folder
from marketlens.sources.keyed import KeyedTables
from marketlens.streaming import quotes as quote_stream
from marketlens.streaming.news import read_news, take_in_news
from marketlens.streaming.quotes import read_quotes, take_in_quotes


def _store(spark: SparkSession, root: str | None) -> KeyedTables:
    return KeyedTables(spark, root or run_folder(spark, "store"))


def load_assets(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the assets table, with rejected snapshots in quarantine, and return it."""
    store = _store(spark, root)
    jobs.load_assets_job(spark, folder, store)
    return jobs.read_assets(spark, store)


def asset_versions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Continue the table of asset versions and return it: attributes with the period in which they held."""
    store = _store(spark, root)
    jobs.asset_versions_job(spark, folder, store)
    return jobs.read_asset_versions(spark, store)


def backfill_daily_bars(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the daily bars, with rejected ones in quarantine, and return the table."""
    store = _store(spark, root)
    jobs.backfill_job(spark, folder, store)
    return jobs.read_daily_bars(spark, store)


def compute_daily_measures(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load assets and bars, replace the measures table and return it."""
    store = _store(spark, root)
    jobs.load_assets_job(spark, folder, store)
    jobs.backfill_job(spark, folder, store)
    jobs.measures_job(spark, store)
    return jobs.read_measures(spark, store)


def _take_in_news(spark: SparkSession, folder: str, store: KeyedTables) -> None:
    take_in_news(spark, f"{folder.rstrip('/')}/news_messages.parquet", store.root, f"{store.root}/checkpoints/news")


def _patched_news(spark: SparkSession, folder: str, root: str | None, now: datetime | None) -> DataFrame:
    """Ingest the news topics, enrich pending rows that have a usable reply, and return the stored table."""
    store = _store(spark, root)
    _take_in_news(spark, folder, store)
    jobs.enrich_pending_job(spark, store, news.enrichment_results(spark, folder), now)
    return read_news(spark, store.root)


def apply_enrichment(spark: SparkSession, folder: str, root: str | None = None,
                     now: datetime = news.ENRICHED_AT) -> DataFrame:
    """Update stored news with their enrichment; every row, with whether it has one."""
    return news.enrichment_status(_patched_news(spark, folder, root, now))


def enrich_news_from_replies(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Update stored news with their first usable reply; one row per enriched article."""
    return enrich.flatten_enrichment(_patched_news(spark, folder, root, None))


def drain_pending_enrichment(spark: SparkSession, folder: str, root: str | None = None,
                             run_size: int = news.RUN_SIZE) -> DataFrame:
    """Ingest the news topics and enrich ``run_size`` pending articles at a time, writing after each run.

    One row per article taken: whether it could be enriched, and the run that took it.
    """
    store = _store(spark, root)
    _take_in_news(spark, folder, store)
    replies = spark.read.parquet(f"{folder.rstrip('/')}/model_replies.parquet")
    return jobs.drain_enrichment_job(spark, store, replies, news.build_aliases(spark, folder), run_size)


def _fill_market_tables(spark: SparkSession, folder: str, store: KeyedTables) -> None:
    """Bring assets, daily bars, measures and quotes up to date with the inputs, assets first."""
    jobs.load_assets_job(spark, folder, store)
    jobs.backfill_job(spark, folder, store)
    jobs.measures_job(spark, store)
    _take_in_quotes(spark, folder, store)


def _take_in_quotes(spark: SparkSession, folder: str, store: KeyedTables) -> None:
    take_in_quotes(spark, f"{folder.rstrip('/')}/quote_messages.parquet", store.root, f"{store.root}/checkpoints/quotes",
                   lambda: jobs.stored_assets(store))


def rebuild_market_store(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Fill all five tables from the raw inputs; rows per table, and how many articles are enriched.

    The streams' checkpoints lie in the store, so a later run on it takes in new messages only.
    """
    store = _store(spark, root)
    _fill_market_tables(spark, folder, store)
    articles = _patched_news(spark, folder, store.root, None)
    tables = {"assets": jobs.read_assets(spark, store), "daily_bars": jobs.read_daily_bars(spark, store),
              "measures": jobs.read_measures(spark, store), "quotes": read_quotes(spark, store.root)}
    counts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.lit(None).cast("long").alias("enriched"))
              for name, df in tables.items()]
    counts.append(articles.agg(F.lit("news").alias("table_name"), F.count(F.lit(1)).alias("rows"), F.count("metadata").alias("enriched")))
    return reduce(DataFrame.unionByName, counts)


def rename_symbols(spark: SparkSession, folder: str, requests: DataFrame, root: str | None = None) -> DataFrame:
    """Bring the market tables up to date, apply ``requests(old_symbol, new_symbol)`` to them and return the report."""
    store = _store(spark, root)
    _fill_market_tables(spark, folder, store)
    return jobs.rename_job(spark, store, requests)


def delete_assets(spark: SparkSession, folder: str, symbols: DataFrame, root: str | None = None) -> DataFrame:
    """Bring the market tables up to date, delete the assets that none of them refers to and return the report."""
    store = _store(spark, root)
    _fill_market_tables(spark, folder, store)
    return jobs.delete_job(spark, store, symbols)


def retry_quarantined_quotes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load new assets and new quotes, then take in the quarantined quotes that have an asset by now; counts per symbol."""
    store = _store(spark, root)
    _take_in_quotes(spark, folder, store)
    jobs.load_assets_job(spark, folder, store)
    return quote_stream.retry_quarantined_quotes(spark, store.root, lambda: jobs.stored_assets(store))


def recover_missed_quotes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Take in the quote topic, then fill its gaps from the vendor's one-minute bars; returns the added quotes."""
    store = _store(spark, root)
    jobs.load_assets_job(spark, folder, store)
    _take_in_quotes(spark, folder, store)
    return jobs.recover_quotes_job(spark, store, table(spark, folder, "minute_bars"), table(spark, folder, "universe"))


# ---------------------------------------------------------------- the dashboard's views of a store

def market_overview(spark: SparkSession, root: str) -> DataFrame:
    """The latest quote of every asset, from the stored tables."""
    return market.market_overview(jobs.read_assets(spark, KeyedTables(spark, root)), read_quotes(spark, root))


def asset_detail(spark: SparkSession, root: str, symbols: list[str]) -> DataFrame:
    """Prices and indicators of the chosen assets by date, from the stored tables."""
    store = KeyedTables(spark, root)
    return market.asset_detail(jobs.read_daily_bars(spark, store), jobs.read_measures(spark, store), symbols)


def news_feed(spark: SparkSession, root: str) -> DataFrame:
    """The enriched articles, from the stored tables."""
    return news_views.news_feed(read_news(spark, root))
