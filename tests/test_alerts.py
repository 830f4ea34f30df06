"""Price alerts against a plain-Python statement of their rule, also after revisions and with late quotes."""

import math

from marketlens.plans import daily, quotes
from marketlens.plans.assets import known_symbols
from marketlens.sources.keyed import KeyedTables
from marketlens.streaming import alerts


def expected_alerts(quotes_, bars, measures, factor):
    volatility = {(m.symbol, m.trade_date): m.volatility_30 for m in measures}
    dates = {}
    for b in bars:
        if b.close is not None and b.close > 0:
            dates.setdefault(b.symbol, []).append((b.trade_date, b.close))
    out = {}
    for q in quotes_:
        earlier = [d for d in dates.get(q.symbol, []) if d[0] < q.ts.date()]
        if q.close is not None and q.close > 0 and earlier:
            day, close = max(earlier)
            limit, move = volatility.get((q.symbol, day)), math.log(float(q.close) / float(close))
            if limit is not None and abs(move) > factor * float(limit):
                out[q.symbol, q.ts] = (q.close, day, close, limit, round(move, 9))
    return out


def found_alerts(rows):
    return {(r.symbol, r.ts): (r.close, r.bar_date, r.bar_close, r.volatility_30, round(r.move, 9)) for r in rows.collect()}


def test_alerts_follow_the_final_quotes(spark, sf0001, scratch_dir):
    bars, measures = daily.backfill_daily_bars(spark, sf0001).cache(), daily.compute_daily_measures(spark, sf0001).cache()
    stored = quotes.ingest_quote_stream(spark, sf0001).collect()
    expected = expected_alerts(stored, bars.collect(), measures.collect(), 1.0)
    assert expected and found_alerts(alerts.price_move_alerts(spark, sf0001, 1.0)) == expected

    # The messages in two halves, the later one first.
    messages = spark.read.parquet(f"{sf0001}/quote_messages.parquet")
    tables = KeyedTables(spark, f"{scratch_dir}/tables")
    writer = alerts.writer_with(alerts.reference_bars(bars, measures), 1.0)(tables, known_symbols(spark, sf0001))
    writer(messages.where("offset % 2 = 1"), 0)
    writer(messages.where("offset % 2 = 0"), 1)
    assert found_alerts(alerts.read_alerts(spark, tables.root)) == expected


def test_a_revision_removes_the_last_alert_of_a_day(spark, scratch_dir):
    # Quotes and bars are made up for the test.
    references = spark.createDataFrame([("A", "2026-05-01", 100.0, None, 0.01)], "symbol string, bar_date string, bar_close double, until date, volatility_30 double")
    references = references.selectExpr("symbol", "date(bar_date) bar_date", "cast(bar_close as decimal(14,4)) bar_close", "until",
                                       "cast(volatility_30 as decimal(12,8)) volatility_30")
    writer = alerts.writer_with(references)(KeyedTables(spark, scratch_dir), spark.createDataFrame([("A",)], "symbol string"))
    message = lambda offset, close: spark.sql(
        f"""select 'market.quotes' topic, 0 partition, {offset}L offset, timestamp'2026-05-04 10:0{offset}:00Z' timestamp, cast(null as binary) key,
            cast('{{"symbol": "A", "timestamp": "2026-05-04T10:00:00Z", "close": {close}}}' as binary) value""")
    writer(message(1, 110), 0)
    assert [r.symbol for r in alerts.read_alerts(spark, scratch_dir).collect()] == ["A"]
    writer(message(2, 101), 1)
    assert alerts.read_alerts(spark, scratch_dir).count() == 0
