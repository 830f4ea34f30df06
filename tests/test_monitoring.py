"""Operational reports on small built rows and on the stored tables."""

import datetime as dt
from collections import Counter

from marketlens.operators import monitoring
from marketlens.plans import monitoring as reports
from marketlens.plans import news, quotes


def test_daily_bar_gaps_by_asset_class(spark):
    bars = spark.createDataFrame(
        [("EQ", dt.date(2026, 6, d)) for d in (19, 22, 24)] + [("COIN", dt.date(2026, 6, d)) for d in (19, 21, 22)],
        "symbol string, trade_date date")
    universe = spark.createDataFrame([("EQ", "equity"), ("COIN", "crypto")], "symbol string, asset_class string")
    gaps = sorted((r.symbol, r.trade_date.day) for r in monitoring.daily_bar_gaps(bars, universe).collect())
    assert gaps == [("COIN", 20), ("EQ", 23)]


def test_stale_quotes(spark):
    latest = spark.createDataFrame([("A", dt.datetime(2026, 6, 26, 12)), ("B", dt.datetime(2026, 6, 20)),
                                    ("C", dt.datetime(2026, 6, 25, 13))], "symbol string, ts timestamp_ntz")
    assert [r.symbol for r in monitoring.stale_quotes(latest).collect()] == ["B"]
    late = monitoring.stale_quotes(latest, dt.datetime(2026, 6, 27, 12), dt.timedelta(hours=12)).collect()
    assert sorted(r.symbol for r in late) == ["A", "B", "C"]


def test_reject_summary_counts_every_reason(spark, sf001):
    expected = Counter()
    for r in quotes.quote_rejects(spark, sf001).collect():
        for reason in r.reasons:
            expected[reason] += 1
    got = Counter()
    for r in reports.quote_rejects_summary(spark, sf001).collect():
        got[r.reason] += r.messages
    assert got == expected


def test_news_per_source_adds_up(spark, sf001):
    rows = reports.news_per_source(spark, sf001).collect()
    assert sum(r.articles for r in rows) == news.ingest_news_stream(spark, sf001).count()
    assert sum(r.enriched for r in rows) == news.enrich_news_from_replies(spark, sf001).count()


def test_quote_batch_counts_add_up(spark, sf001):
    rows = quotes.quote_batch_counts(spark, sf001).collect()
    checked = quotes.checked_quotes(spark, sf001)
    assert sum(r.messages for r in rows) == checked.count()
    assert sum(r.accepted for r in rows) == checked.where("size(reasons) = 0").count()
    assert all(r.messages == r.accepted + r.rejected and r.rows_written <= r.accepted for r in rows)
    assert all(r.messages > 0 for r in rows)
