"""Quote recovery, live indicators, asset versions, peers and the entity review against plain-Python statements of their rules."""

import datetime as dt
import math
import unicodedata
from collections import defaultdict
from statistics import correlation

import numpy as np
import pytest

from marketlens.operators import merge, peers
from marketlens.operators.measures import compute_measures
from marketlens.plans import assets, daily, jobs, quotes, stored
from marketlens.sources.keyed import KeyedTables
from marketlens.streaming import measures as live


def test_peers_equal_pairwise_correlations(spark, sf001):
    measures = daily.compute_daily_measures(spark, sf001).cache()
    returns = defaultdict(dict)
    for r in measures.where("log_return is not null").collect():
        returns[r.symbol][r.trade_date] = float(r.log_return)
    expected = {}
    for symbol, own in returns.items():
        ranked = []
        for peer, other in returns.items():
            days = own.keys() & other.keys()
            a, b = [own[d] for d in days], [other[d] for d in days]
            if peer != symbol and len(days) >= 30 and len(set(a)) > 1 and len(set(b)) > 1:
                ranked.append((-round(correlation(a, b), 6), peer, len(days)))
        for place, (value, peer, days) in enumerate(sorted(ranked)[:5], 1):
            expected[symbol, place] = (peer, days, pytest.approx(-value, abs=1.1e-6))
    assert expected
    # One block, and several: each pair of blocks is a task of its own.
    for block in (peers.BLOCK, 4):
        assert {(r.symbol, r.position): (r.peer, r.days, r.correlation) for r in peers.asset_peers(measures, block=block).collect()} == expected


def test_correlation_of_constant_and_distant_values():
    rows = np.array([[1e3 + 1e-4 * i for i in range(6)], [5.0] * 6, [1, 2, np.nan, 1, 0, 3]])
    days, values = peers.correlations(rows, rows)
    assert days.tolist() == [[6, 6, 5], [6, 6, 5], [5, 5, 5]]
    assert np.isnan(values[1]).all() and np.isnan(values[:, 1]).all()
    assert values[0, 0] == pytest.approx(1) and values[0, 2] == pytest.approx(correlation([0, 1, 3, 4, 5], [1, 2, 1, 0, 3]), abs=1e-6)


def in_word(entity: str, keyword: str) -> bool:
    """Whether every occurrence of the keyword touches a letter or decimal digit."""
    part = lambda c: c != "" and (unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")
    starts = [i for i in range(len(entity)) if entity.startswith(keyword, i)]
    return all(part(entity[i - 1:i] if i else "") or part(entity[i + len(keyword):][:1]) for i in starts)


def expected_review(articles, aliases):
    named = defaultdict(set)
    for link, entities in articles:
        for entity in entities or []:
            named[entity].add(link)
    out = {}
    for entity, links in named.items():
        found = defaultdict(list)
        for symbol, keyword in aliases:
            if keyword in entity:
                found[symbol].append(in_word(entity, keyword))
        out[entity] = (len(links), sorted(found), sorted(s for s, inside in found.items() if all(inside)))
    return out


def reviewed(rows):
    return {r.entity: (r.articles, r.symbols, r.doubtful) for r in rows.collect()}


def test_asset_versions(spark, sf001, scratch_dir):
    at = lambda day: dt.datetime(2026, 1, 1) + dt.timedelta(days=day)
    # Snapshots are made up for the test: same, changed, changed back, NULL, over two months, one repeated.
    sectors = {"A": [(0, "x"), (5, "x"), (20, "y"), (40, "y"), (45, "x"), (45, "x"), (80, None)], "B": [(3, None), (60, None)]}
    rows = [(s, at(day), "n", "t", sector, None, None, "", "") for s, steps in sectors.items() for day, sector in steps]
    schema = "symbol string, fetched_at timestamp, name string, type string, sector string, industry string, country string, currency string, exchange string"
    snapshots = spark.createDataFrame(rows, schema)
    expected = {("A", "x", at(0), at(20)), ("A", "y", at(20), at(45)), ("A", "x", at(45), at(80)), ("A", None, at(80), None), ("B", None, at(3), None)}
    table = spark.createDataFrame([], jobs.ASSET_VERSIONS)
    for day in (0, 19, 42, 90, 90):
        table = merge.upsert_asset_versions(table, snapshots.where(snapshots.fetched_at <= at(day))).checkpoint()
    assert {(r.symbol, r.sector, r.valid_from, r.valid_to) for r in table.collect()} == expected and table.count() == len(expected)

    first = stored.asset_versions(spark, sf001, scratch_dir).collect()
    assert sorted(map(str, first)) == sorted(map(str, stored.asset_versions(spark, sf001, scratch_dir).collect()))
    current = {tuple(r)[:9] for r in first if r.valid_to is None}
    assert current == {tuple(r) for r in assets.load_assets(spark, sf001).collect()}


def test_missed_quotes_are_recovered_once(spark, sf0001, scratch_dir):
    before = {(r.symbol, r.ts): r for r in quotes.ingest_quote_stream(spark, sf0001).collect()}
    times = defaultdict(list)
    for symbol, ts in before:
        times[symbol].append(ts)
    known = {r.symbol for r in assets.known_symbols(spark, sf0001).collect()} & {r.symbol for r in spark.read.parquet(f"{sf0001}/universe.parquet").collect()}
    wanted = {}
    for r in spark.read.parquet(f"{sf0001}/minute_bars.parquet").collect():
        if r.symbol in known and r.timestamp and max((abs(p) for p in (r.Open, r.High, r.Low, r.Close) if p and not math.isnan(p)), default=0) < 9e9:
            ts = dt.datetime.fromisoformat(r.timestamp).astimezone(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
            if not any(ts <= t < ts + dt.timedelta(minutes=1) for t in times[r.symbol]):
                wanted[r.symbol, ts] = max(wanted.get((r.symbol, ts), r.fetched_at), r.fetched_at)
    added = stored.recover_missed_quotes(spark, sf0001, scratch_dir).collect()
    assert wanted and {(r.symbol, r.ts): r.ingested_at for r in added} == wanted and len(added) == len(wanted)
    after = {(r.symbol, r.ts): r for r in jobs.read_quotes(spark, scratch_dir).collect()}
    assert after == before | {(r.symbol, r.ts): r for r in added}
    assert stored.recover_missed_quotes(spark, sf0001, scratch_dir).count() == 0
    assert len(after) == jobs.read_quotes(spark, scratch_dir).count()


def test_live_measures_follow_the_final_quotes(spark, sf0001, scratch_dir):
    bars = daily.backfill_daily_bars(spark, sf0001).where("trade_date < date'2000-01-01' or pmod(hash(symbol), 3) > 0").cache()
    universe = spark.read.parquet(f"{sf0001}/universe.parquet")
    history = defaultdict(dict)
    for r in bars.collect():
        history[r.symbol][r.trade_date] = r.close
    closes = {}
    for r in sorted(quotes.ingest_quote_stream(spark, sf0001).collect(), key=lambda r: r.ts):
        if r.close is not None:
            closes[r.symbol, r.ts.date()] = r.close
    tracked = {r.symbol for r in universe.collect()}
    new = {k: c for k, c in closes.items() if k[0] in tracked and k[1] > max(history[k[0]], default=dt.date.min)}
    series = [(s, d, c, None) for s, days in history.items() for d, c in days.items()] + [(*k, c, None) for k, c in new.items()]
    whole = compute_measures(spark.createDataFrame(series, "symbol string, trade_date date, close decimal(14,4), volume bigint"))
    expected = {(r.symbol, r.trade_date): (new[r.symbol, r.trade_date], r.log_return, r.volatility_30, r.sma_20, r.sma_50, r.trend)
                for r in whole.collect() if (r.symbol, r.trade_date) in new}
    assert expected

    # The messages in three parts, out of order, one of them twice.
    writer = live.writer_with(live.recent_bars(bars, universe).cache())(KeyedTables(spark, scratch_dir), assets.known_symbols(spark, sf0001).cache())
    messages = spark.read.parquet(f"{sf0001}/quote_messages.parquet")
    for number, part in enumerate((2, 0, 1, 0)):
        writer(messages.where(f"offset % 3 = {part}"), number)
    found = live.read_live_measures(spark, scratch_dir).collect()
    assert {(r.symbol, r.trade_date): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)
