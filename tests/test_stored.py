"""Jobs that keep tables: the tables are there afterwards, and running again changes nothing."""

import json

import pytest

from marketlens.plans import assets, daily, feeds, news, quotes, stored
from tests.compare import diff_rows, spark_rows


@pytest.mark.parametrize("job, stated, tables", [
    (stored.load_assets, assets.load_assets, ["assets", "asset_rejects"]),
    (stored.backfill_daily_bars, daily.backfill_daily_bars, ["daily_bars", "daily_bar_rejects"]),
    (stored.compute_daily_measures, daily.compute_daily_measures, ["assets", "daily_bars", "measures"]),
    (stored.apply_enrichment, news.apply_enrichment, ["news", "news_rejects"]),
    (stored.drain_pending_enrichment, news.drain_pending_enrichment, ["news", "enrichment"])])
def test_tables_are_kept_and_reruns_change_nothing(spark, sf0001, scratch_dir, job, stated, tables):
    import os
    first = spark_rows(job(spark, sf0001, f"{scratch_dir}/store"))
    assert first and not diff_rows(first, spark_rows(stated(spark, sf0001)))
    assert set(tables) <= set(os.listdir(f"{scratch_dir}/store"))
    assert not diff_rows(spark_rows(job(spark, sf0001, f"{scratch_dir}/store")), first)


@pytest.mark.parametrize("job, topic, fields", [
    (quotes.publish_latest_quotes, "market.quotes", quotes.QUOTE_FIELDS), (feeds.publish_feed_articles, None, feeds.ARTICLE_FIELDS)])
def test_every_row_is_published(spark, sf0001, scratch_dir, job, topic, fields):
    rows = job(spark, sf0001, f"{scratch_dir}/topics").collect()
    sent = [(r.topic, json.loads(r.value)) for r in spark.read.text(f"{scratch_dir}/topics").collect()]
    expected = [(topic or r.topic, {f: r[f] for f in fields}) for r in rows]
    assert rows and sorted(map(str, sent)) == sorted(map(str, expected))
