"""Studies, candles and the rebuilt store against plain-Python statements of their rules."""

import datetime as dt
import math
from collections import defaultdict
from statistics import median

import pytest

from marketlens.operators import monitoring, signals
from marketlens.plans import daily, jobs, news, quotes, stored
from marketlens.sources.keyed import KeyedTables
from marketlens.streaming import candles

DAY = dt.date(2026, 6, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def measures(spark, sf001):
    rows = defaultdict(list)
    for r in daily.compute_daily_measures(spark, sf001).collect():
        rows[r.symbol].append(r)
    return {s: sorted(rs, key=lambda r: r.trade_date) for s, rs in rows.items()}


def test_reactions_use_the_bars_around_the_date(spark):
    bars = spark.createDataFrame([("A", day(0), 10.0), ("A", day(2), 0.0), ("A", day(3), 99.0), ("A", day(4), 20.0), ("B", day(0), 5.0)],
                                 "symbol string, trade_date date, close double")
    events = spark.createDataFrame([("x", "A", day(3), "hausse"), ("y", "A", day(3), "baisse"), ("z", "A", day(2), "neutre"),
                                    ("u", "B", day(1), "hausse"), ("v", "C", day(1), None), ("w", "A", day(0), "hausse")],
                                   "link string, symbol string, news_date date, impact string")
    found = {r.link: (r.before_close, r.after_close, r.as_expected) for r in signals.price_reactions(events, bars).collect()}
    assert found == {"x": (10, 20, True), "y": (10, 20, False), "z": (10, 99, None), "u": (5, None, None), "v": (None, None, None),
                     "w": (None, 99, None)}


def test_refused_bars_are_listed_with_every_reason(spark, sf0001, scratch_dir):
    """Bars made up for this test: sound, too high twice, unknown, both, untracked, without price."""
    profiles = spark.read.parquet(f"{sf0001}/asset_profiles.parquet").limit(1)
    profiles.selectExpr("'A' symbol", "fetched_at", "'n' shortName", "quoteType", "sector", "industry", "country", "'EUR' currency",
                        "exchange").write.parquet(f"{scratch_dir}/asset_profiles.parquet")
    spark.createDataFrame([("A",), ("B",)], "symbol string").write.parquet(f"{scratch_dir}/universe.parquet")
    rows = [("A", "1", 1.0), ("A", "2", 1.2e10), ("A", "2", 1.2e10), ("B", "3", float("nan")), ("B", "4", float("inf")), ("C", "5", 1e11),
            ("A", "6", None)]
    (spark.createDataFrame(rows, "symbol string, timestamp string, Open double")
     .selectExpr("*", "1D High", "1D Low", "1D Close", "1D Volume", "timestamp'2026-01-01' fetched_at")
     .write.parquet(f"{scratch_dir}/daily_history.parquet"))
    far, unknown = "price_out_of_range", "unknown_symbol"
    found = sorted((r.timestamp, r.reasons) for r in daily.daily_bar_rejects(spark, scratch_dir).collect())
    assert found == [("2", [far]), ("2", [far]), ("3", [unknown]), ("4", [far, unknown])]
    assert daily.checked_history(spark, scratch_dir).where("reason is not null").count() == 4


def test_holidays_are_no_gaps(spark):
    at = dt.datetime(2026, 1, 1)
    notices = spark.createDataFrame(
        [("X", day(1), "closed", "old", at), ("X", day(1), "closed", None, at + dt.timedelta(1)), ("X", day(2), "closed", "h", at),
         ("X", day(2), "open", "h", at + dt.timedelta(1)), ("X", day(3), "half_day", "h", at)],
        "exchange string, trade_date date, status string, holiday string, published_at timestamp")
    closed = monitoring.closed_days(notices)
    assert [tuple(r) for r in closed.collect()] == [("X", day(1), None)]
    bars = spark.createDataFrame([("A", day(0)), ("A", day(3))], "symbol string, trade_date date")
    universe = spark.createDataFrame([("A", "equity")], "symbol string, asset_class string")
    holidays = closed.selectExpr("'A' symbol", "trade_date")
    assert [r.trade_date for r in monitoring.daily_bar_gaps(bars, universe, holidays).collect()] == [day(2)]


def test_candles_follow_from_the_final_quotes(spark, sf001):
    hours = defaultdict(list)
    for r in quotes.ingest_quote_stream(spark, sf001).collect():
        hours[r.symbol, r.ts.replace(minute=0, second=0)].append(r)
    found = candles.ingest_hourly_candles(spark, sf001).collect()
    assert len(found) == len(hours)
    for r in found:
        rows = sorted(hours[r.symbol, r.hour_start], key=lambda q: q.ts)
        some = lambda name: [q[name] for q in rows if q[name] is not None] or [None]
        assert tuple(r)[2:] == (some("open")[0], max(some("high")), min(some("low")), some("close")[-1],
                                sum(some("volume")) if some("volume") != [None] else None, len(rows))


def test_rebuilt_store_is_stable(spark, sf0001, scratch_dir):
    first = sorted(map(tuple, stored.rebuild_market_store(spark, sf0001, scratch_dir).collect()), key=str)
    assert first == sorted(map(tuple, stored.rebuild_market_store(spark, sf0001, scratch_dir).collect()), key=str)
    counts = {name: (rows, enriched) for name, rows, enriched in first}
    assert counts["quotes"] == (quotes.ingest_quote_stream(spark, sf0001).count(), None)
    assert counts["measures"] == (daily.compute_daily_measures(spark, sf0001).count(), None)
    assert counts["news"] == (news.ingest_news_stream(spark, sf0001).count(), news.enrich_news_from_replies(spark, sf0001).count())


def test_stored_rename_moves_every_table(spark, sf0001, scratch_dir):
    symbol = daily.backfill_daily_bars(spark, sf0001).first().symbol
    request = spark.createDataFrame([(symbol, "NEW.N")], "old_symbol string, new_symbol string")
    report = stored.rename_symbols(spark, sf0001, request, scratch_dir).first()
    assert report.status == "renamed" and report.moved > 0
    store = KeyedTables(spark, scratch_dir)
    symbols = lambda: [{r.symbol for r in rows.select("symbol").distinct().collect()} for rows in (
        jobs.read_assets(spark, store), jobs.read_daily_bars(spark, store), jobs.read_measures(spark, store))]
    assert all("NEW.N" in s and symbol not in s for s in symbols())
    # A later load brings the old symbol again; the asset stays one, under its new symbol.
    before = symbols()
    jobs.load_assets_job(spark, sf0001, store)
    jobs.backfill_job(spark, sf0001, store)
    assert symbols() == before
    # Renamed again, and back: the asset is known by its last symbol only.
    for old, new in (("NEW.N", "NEWER"), ("NEWER", symbol)):
        again = spark.createDataFrame([(old, new)], "old_symbol string, new_symbol string")
        assert jobs.rename_job(spark, store, again).first().status == "renamed"
        assert all(new in s and old not in s for s in symbols())
