"""Edge cases of each rule on small rows built here (all values are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions.time import local_date, to_utc
from marketlens.operators import admin, decode, enrich, linking, market, measures, merge, news, validate
from marketlens.sources import feeds as feed_source

D = Decimal


def bars(spark, closes, volumes=None, symbol="S"):
    volumes = volumes or closes
    rows = [(symbol, dt.date(2026, 1, 1) + dt.timedelta(days=i), None if c is None else D(str(c)),
             None if v is None else int(v)) for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close decimal(14,4), volume bigint")


def test_measures_short_series(spark):
    out = measures.compute_measures(bars(spark, [100, 110, 99, 0, 50, None], [10, 11, 11, 20, 7, None])) \
        .orderBy("trade_date").collect()
    assert [r.log_return for r in out] == [None, D("0.09531018"), D("-0.10536052"), None, None, None]
    assert [r.volatility_30 for r in out] == [None, None] + [D("0.14189561")] * 4
    assert [r.sma_20 for r in out] == [D("100.0000"), D("105.0000"), D("103.0000"), D("77.2500"), D("71.8000"), D("71.8000")]
    assert [r.volume_ma_20 for r in out] == [10, 10, 10, 13, 11, 11]
    assert all(r.sma_50 == r.sma_20 and r.trend == "baissiere" for r in out)


def test_measures_ramp(spark):
    ramp = list(range(1, 61))
    out = {r.trade_date.toordinal() - dt.date(2026, 1, 1).toordinal() + 1: r
           for r in measures.compute_measures(bars(spark, ramp)).collect()}
    assert (out[20].log_return, out[20].volatility_30, out[20].sma_20, out[20].sma_50, out[20].trend) == \
        (D("0.05129329"), D("0.15896456"), D("10.5000"), D("10.5000"), "baissiere")
    assert (out[21].sma_20, out[21].sma_50, out[21].volume_ma_20, out[21].trend) == \
        (D("11.5000"), D("11.0000"), 11, "haussiere")
    assert (out[60].volatility_30, out[60].sma_50, out[60].volume_ma_20) == (D("0.00473675"), D("35.5000"), 50)


def test_measures_share_one_sort(spark):
    plan = measures.compute_measures(bars(spark, list(range(1, 30))))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_measures_never_mix_symbols(spark):
    both = bars(spark, [1, 2, 3], symbol="A").unionByName(bars(spark, [100, 50], symbol="B"))
    out = {(r.symbol, r.trade_date.day): r for r in measures.compute_measures(both).collect()}
    assert out[("B", 1)].log_return is None and out[("B", 1)].sma_20 == D("100.0000")


@pytest.mark.parametrize("text,expected", [
    ("2026-06-26T15:59:00-04:00", dt.datetime(2026, 6, 26, 19, 59)),
    ("2026-06-26T21:59:00+02:00", dt.datetime(2026, 6, 26, 19, 59)),
    ("2026-06-26T19:59:00.750Z", dt.datetime(2026, 6, 26, 19, 59)),
    ("2026-06-26T19:59:00", dt.datetime(2026, 6, 26, 19, 59)),
    ("2026-06-26T00:30:00+02:00", dt.datetime(2026, 6, 25, 22, 30)),
    ("bad", None), ("2026-02-30T10:00:00Z", None), ("2026-06-26 19:59:00", None), (None, None),
])
def test_to_utc(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(to_utc(F.col("t")).alias("ts")).first()
    assert row.ts == expected


def test_local_date_keeps_exchange_day(spark):
    row = spark.createDataFrame([("2026-06-26T00:00:00+02:00",)], "t string").select(local_date(F.col("t")).alias("d")).first()
    assert row.d == dt.date(2026, 6, 26)


def quote_messages(spark, rows):
    """(partition, offset, minute, JSON text) -> broker envelopes on the quote topic."""
    base = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    data = [("market.quotes", p, o, base + dt.timedelta(minutes=m), None, None if v is None else v.encode())
            for p, o, m, v in rows]
    return spark.createDataFrame(data, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")


def assets_of(spark, *symbols):
    return spark.createDataFrame([(s, s.title()) for s in symbols], "symbol string, name string")


def q(symbol="AAA", time="2026-06-26T15:59:00-04:00", close=10.0, volume=5, **extra):
    import json
    body = {"symbol": symbol, "timestamp": time, "open": 1.0, "high": 2.0, "low": 0.5, "close": close, "volume": volume}
    body.update(extra)
    return json.dumps(body)


def test_quote_rejects_list_every_reason(spark):
    msgs = quote_messages(spark, [
        (0, 0, 0, q()),
        (0, 1, 1, "not json"), (0, 2, 2, ""), (0, 3, 3, '{"symbol": "AAA"'), (0, 4, 4, None),
        (0, 5, 5, q(symbol="A-VERY-LONG-SYMBOL-X", time="bad", volume=2.5, close=1.2e10)),
        (0, 6, 6, q(symbol=None)), (0, 7, 7, q(symbol=" AAA")), (0, 8, 8, q(volume=None, venue="X")),
    ])
    checked = validate.quote_checks(decode.decode_quote_fields(msgs), assets_of(spark, "AAA"))
    reasons = {r.offset: r.reasons for r in checked.collect()}
    assert reasons[0] == [] and reasons[8] == []
    assert reasons[1] == reasons[2] == reasons[3] == reasons[4] == ["not_json"]
    assert reasons[5] == ["bad_timestamp", "bad_volume", "price_out_of_range", "symbol_too_long", "unknown_symbol"]
    assert reasons[6] == ["missing_symbol"]
    assert reasons[7] == ["unknown_symbol"]


def test_quote_upsert_last_write_wins(spark):
    msgs = quote_messages(spark, [
        (0, 0, 0, q(close=10.0)),
        (1, 0, 5, q(time="2026-06-26T21:59:00+02:00", close=11.0)),
        (0, 1, 9, q(close=None)),
        (0, 2, 12, q(time="2026-06-25T10:00:00Z", close=7.0)),
    ])
    checked = validate.quote_checks(decode.decode_quote_fields(msgs), assets_of(spark, "AAA"))
    state = merge.upsert_quotes(None, merge.quote_updates(checked))
    rows = {r.ts: r for r in state.collect()}
    latest = rows[dt.datetime(2026, 6, 26, 19, 59)]
    assert latest.close is None and latest.ingested_at == dt.datetime(2026, 6, 1, 0, 0)
    overview = market.market_overview(assets_of(spark, "AAA", "BBB").withColumn("type", F.lit("EQUITY")),
                                      state.drop(merge.ARRIVAL)).collect()
    assert [(r.symbol, r.close, r.ts) for r in overview] == [("AAA", None, dt.datetime(2026, 6, 26, 19, 59))]
    # Cutting the same messages into two batches gives the same state.
    first = merge.upsert_quotes(None, merge.quote_updates(checked.where("offset < 1 and partition = 0")))
    second = merge.upsert_quotes(first, merge.quote_updates(checked.where("not (offset < 1 and partition = 0)")))
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, state.collect()))


def profiles(spark, rows):
    return spark.createDataFrame(
        [(s, dt.datetime(2026, 1, d), name, "EQUITY", sector, None, None, "USD", "NYQ") for s, d, name, sector in rows],
        "symbol string, fetched_at timestamp, name string, type string, sector string, industry string, "
        "country string, currency string, exchange string")


def test_assets_updated_at_moves_only_on_change(spark):
    snaps = profiles(spark, [("A", 1, "Apple Inc.", "Tech"), ("A", 2, "Apple Inc.", "Tech"), ("A", 3, "Apple Inc.", "Tech"),
                             ("B", 1, "Bee", None), ("B", 2, "Bee", "Food"), ("B", 3, "Bee", None)])
    state = {r.symbol: r for r in merge.upsert_assets(None, snaps).collect()}
    assert state["A"].updated_at == dt.datetime(2026, 1, 1)
    assert state["B"].updated_at == dt.datetime(2026, 1, 3) and state["B"].sector is None
    first = merge.upsert_assets(None, snaps.where("fetched_at < '2026-01-02'"))
    again = merge.upsert_assets(first, snaps)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merge.upsert_assets(None, snaps).collect()))
    assert sorted(map(tuple, merge.upsert_assets(again, snaps).collect())) == sorted(map(tuple, again.collect()))


def test_news_upsert_keeps_enrichment(spark):
    def msg(offset, topic, title, link):
        import json
        body = json.dumps({"source": "S", "title": title, "summary": "", "link": link, "published": ""})
        return (topic, 0, offset, dt.datetime(2026, 6, 1, 0, offset, tzinfo=dt.timezone.utc), None, body.encode())
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
    first = spark.createDataFrame([msg(0, "news.finance", "Old", "L"), msg(1, "news.finance", "x", ""),
                                   msg(2, "news.world", "y", "")], schema)
    table = merge.upsert_news(None, merge.news_updates(decode.decode_news(first)))
    results = spark.createDataFrame([("L", ("economique", "hausse", [], "", ""), "{}", ["AAA"], dt.datetime(2026, 6, 2))],
                                    "link string, metadata struct<event_type string, impact string, entities array<string>, "
                                    "location string, summary string>, metadata_json string, symbols array<string>, "
                                    "enriched_at timestamp")
    enriched = merge.apply_enrichment(table, results.unionByName(results.withColumn("link", F.lit("ghost"))))
    assert enriched.count() == 2
    second = spark.createDataFrame([msg(3, "news.world", "New", "L")], schema)
    after = {r.link: r for r in merge.upsert_news(enriched, merge.news_updates(decode.decode_news(second))).collect()}
    assert after["L"].title == "New" and after["L"].category == "evenement" and after["L"].symbols == ["AAA"]
    assert after[""].category == "evenement" and after[""].title == "y"


REPLIES = [
    ('ok {"impact_attendu":"UP"} bye', "hausse", []),
    ('{"impact_attendu":"Mixed","actifs_concernes":"Apple"}', "mixed", ["apple"]),
    ('{"impact_attendu":null}', "none", []),
    ('{"resume":"x"}', "", []),
    ('{"impact_attendu":"Hausse ","actifs_concernes":[null, 3, "ÉTATS"]}', "hausse ", ["none", "3", "états"]),
    ('{"impact_attendu":"neutral","actifs_concernes":{"Zed":1,"Alpha":2}}', "neutre", ["zed", "alpha"]),
    ('{"impact_attendu":"down","actifs_concernes":7}', "baisse", []),
]
UNUSABLE = ["{}", "no json", "{'a':1}", '{"a":1,}', '{"a":1} {"b":2}', '{"a":NaN}', '{"a":1,"a":2}', None, '{"a": [1, 2}']


def test_reply_parsing(spark):
    rows = [("L%d" % i, 1, dt.datetime(2026, 6, 1), "m", r) for i, (r, _, _) in enumerate(REPLIES)]
    rows += [("U%d" % i, 1, dt.datetime(2026, 6, 1), "m", r) for i, r in enumerate(UNUSABLE)]
    replies = spark.createDataFrame(rows, "link string, attempt int, generated_at timestamp, model string, reply string")
    parsed = {r.link: r for r in enrich.parse_replies(replies).collect()}
    assert sorted(parsed) == sorted("L%d" % i for i in range(len(REPLIES)))
    for i, (_, impact, entities) in enumerate(REPLIES):
        assert (parsed["L%d" % i].impact, parsed["L%d" % i].entities) == (impact, entities)
    flags = {r.link: r.parsed for r in enrich.extract_json(replies).collect()}
    assert flags["U0"] is True and not any(flags["U%d" % i] for i in range(1, len(UNUSABLE)))


def test_linking_rules(spark):
    assets = spark.createDataFrame([("AAPL", "Apple Inc."), ("TSLA", "Tesla, Inc."), ("ETH-USD", None), ("WS", "   ")],
                                   "symbol string, name string")
    manual = spark.createDataFrame([("ETH-USD", "eth"), ("ETH-USD", "ethereum"), ("^GDAXI", "dax")], "symbol string, keyword string")
    aliases = linking.build_aliases(assets, manual)
    assert sorted(map(tuple, aliases.collect())) == sorted([
        ("AAPL", "apple inc."), ("AAPL", "apple"), ("TSLA", "tesla, inc."), ("TSLA", "tesla,"),
        ("ETH-USD", "eth"), ("ETH-USD", "ethereum")])
    cases = {"a": ["apple", "apple inc."], "b": ["pineapple", "netherlands"], "c": ["tesla"], "d": ["aapl"],
             "e": ["dax"], "f": []}
    ents = spark.createDataFrame(list(cases.items()), "link string, entities array<string>")
    got = {r.link: r.symbols for r in linking.link_symbols(ents, aliases).collect()}
    assert got == {"a": ["AAPL"], "b": ["AAPL", "ETH-USD"], "c": [], "d": [], "e": [], "f": []}


def test_keywords_take_one_pass_over_the_assets(spark):
    snapshots = spark.createDataFrame([("AB", "Abel Corp."), ("AB", "Abel"), ("CD", None)], "symbol string, name string")
    assets = snapshots.groupBy("symbol").agg(F.max("name").alias("name"))
    manual = spark.createDataFrame([("AB", "abel"), ("CD", "cedar"), ("CD", None), ("EF", "ef")], "symbol string, keyword string")
    aliases = linking.build_aliases(assets, manual)
    assert sorted(map(tuple, aliases.collect())) == [("AB", "abel"), ("AB", "abel corp."), ("CD", "cedar")]
    assert aliases._jdf.queryExecution().optimizedPlan().toString().count("max(name") == 1


def test_feed_parsing(spark):
    items = "".join(f"<item><title> T{i} </title><link>http://x/{i}</link>"
                    + ("" if i == 3 else f"<description><![CDATA[<p>S{i}</p>]]></description>")
                    + "<pubDate>Mon</pubDate></item>" for i in range(12))
    rss = f'<?xml version="1.0"?><rss version="2.0"><channel>{items}</channel></rss>'
    atom = ('<feed xmlns="http://www.w3.org/2005/Atom"><title>A &amp; B</title><entry><title>E</title>'
            '<link href="http://e"/><updated>U</updated></entry></feed>')
    docs = spark.createDataFrame([("http://rss", dt.datetime(2026, 6, 1), 200, rss),
                                  ("http://atom", dt.datetime(2026, 6, 1), 200, atom),
                                  ("http://cut", dt.datetime(2026, 6, 1), 200, rss[:300]),
                                  ("http://err", dt.datetime(2026, 6, 1), 403, "<html>Forbidden</html>")],
                                 "feed_url string, fetched_at timestamp, http_status int, body string")
    entries = feed_source.parse_feeds(docs)
    rows = {(r.feed_url, r.position): r for r in entries.collect()}
    assert len(rows) == 13
    assert rows[("http://rss", 0)].source == "http://rss" and rows[("http://rss", 0)].title == "T0"
    assert rows[("http://rss", 0)].summary == "<p>S0</p>" and rows[("http://rss", 3)].summary == ""
    assert (rows[("http://atom", 0)].source, rows[("http://atom", 0)].link, rows[("http://atom", 0)].published) == \
        ("A & B", "http://e", "U")
    assert entries.where("position < 10").count() == 11


def test_news_views(spark):
    feed = spark.createDataFrame([("t1", "finance", "economique", "hausse", "", "A, B", "l1"),
                                  ("t2", "evenement", "politique", "", "", "", "l2"),
                                  ("t3", "finance", "reglementaire", "baisse", "", "", "l3")],
                                 "title string, category string, event_type string, impact string, location string, "
                                 "symbols string, link string")
    assert news.filter_news(feed, [], []).count() == 3
    assert news.filter_news(feed, ["economique", "reglementaire"], []).count() == 2
    assert news.filter_news(feed, ["economique", "reglementaire"], ["baisse"]).count() == 1
    facets = sorted(map(tuple, news.news_facets(feed).collect()))
    assert ("impact", "") in facets and len(facets) == 6
    assert news.filtered_count(feed, ["politique"], None).first().asDict() == {"articles": 1, "total": 3}


def test_rename_and_delete(spark):
    assets = spark.createDataFrame([("A", "a"), ("B", "b"), ("C", "c")], "symbol string, name string")
    facts = {"bars": spark.createDataFrame([("A", 1), ("A", 2), ("B", 3)], "symbol string, v int")}
    requests = spark.createDataFrame([("A", "Z"), ("B", "C"), ("X", "Y")], "old_symbol string, new_symbol string")
    report, new_assets, new_facts = admin.rename_symbols(assets, facts, requests)
    got = {r.old_symbol: (r.status, r.reason, r.moved) for r in report.collect()}
    assert got == {"A": ("renamed", None, 2), "B": ("refused", "exists", 0), "X": ("refused", "unknown", 0)}
    assert sorted(r.symbol for r in new_assets.collect()) == ["B", "C", "Z"]
    assert sorted(r.symbol for r in new_facts["bars"].collect()) == ["B", "Z", "Z"]
    wanted = spark.createDataFrame([("A",), ("C",), ("C",), ("Q",)], "symbol string")
    report, remaining = admin.delete_assets(assets, wanted, list(facts.values()))
    assert {r.symbol: r.status for r in report.collect()} == {"A": "blocked", "C": "deleted", "Q": "unknown"}
    assert sorted(r.symbol for r in remaining.collect()) == ["A", "B"]


def test_display_order_and_positions(spark):
    symbols = ["ZED", "^abc", "abd", "ABC", "1X", "-Q", "éa", "eb"]
    assets = spark.createDataFrame([(s, s) for s in symbols], "symbol string, name string").repartition(3)
    got = [r.symbol for r in market.list_assets(assets).collect()]
    assert got == ["-Q", "^abc", "1X", "ABC", "abd", "éa", "eb", "ZED"]
    assert [r.position for r in market.list_assets(assets).collect()] == list(range(1, 9))
