"""Readers and writers: JDBC tables, topic files, JSON publishing; integrity helpers."""

import json
import os

from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import linking, validate
from marketlens.plans import audit, daily, quotes
from marketlens.sources.messages import publish_records, read_topics
from marketlens.sources.tables import replace_table, scan_table

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_replace_keeps_the_table(spark):
    url = "jdbc:derby:memory:marketlens_tests;create=true"
    rows = spark.createDataFrame([("A", 1.5), ("B", 2.5)], "symbol string, v double")
    replace_table(rows, url, "MEASURES", "jdbc", DERBY)
    replace_table(rows.where("symbol = 'B'"), url, "MEASURES", "jdbc", DERBY)
    assert [tuple(r) for r in scan_table(spark, url, "MEASURES", "jdbc", DERBY).collect()] == [("B", 2.5)]


def test_published_quotes_read_back(spark, sf0001, scratch_dir):
    latest = quotes.publish_latest_quotes(spark, sf0001, location=f"{scratch_dir}/topics")
    folder = f"{scratch_dir}/topics/topic=market.quotes"
    lines = [json.loads(line) for name in os.listdir(folder) if name.endswith(".txt")
             for line in open(os.path.join(folder, name), encoding="utf-8")]
    assert len(lines) == latest.count()
    assert all(list(m) == ["symbol", "timestamp", "open", "high", "low", "close", "volume"] for m in lines)


def test_publish_keeps_nulls_and_non_ascii(spark, scratch_dir):
    df = spark.createDataFrame([("news.world", "Économie 📉", None)], "topic string, title string, link string")
    publish_records(df, "topic", ["title", "link"], f"{scratch_dir}/out")
    folder = f"{scratch_dir}/out/topic=news.world"
    text = "".join(open(os.path.join(folder, n), encoding="utf-8").read() for n in os.listdir(folder) if n.endswith(".txt"))
    assert text.strip() == '{"title":"Économie 📉","link":null}'


def test_read_topics_from_files(spark, sf0001):
    envelopes = read_topics(spark, f"{sf0001}/news_messages.parquet", ["news.world"], stream=False)
    assert envelopes.columns == ["topic", "partition", "offset", "timestamp", "key", "value"]
    assert envelopes.where(F.col("topic") != "news.world").count() == 0


def test_conform_and_references(spark):
    rows = spark.createDataFrame([("A", 1, 1.0), ("A", 1, 2.0), ("A", None, 3.0), (None, 4, 4.0), ("TOO-LONG-SYMBOL-XY", 5, None), ("B", 6, 9999999999.99996),
                                  ("C", 7, -1e10), ("D", 8, float("nan")), ("E", 9, 9999999999.9999)], "symbol string, day int, close double")
    schema = schemas.DAILY_BARS
    valid, rejected = validate.conform_table(rows, schema, ["symbol", "day"], {"symbol": 16, "name": 1})
    assert sorted(r.symbol for r in valid.collect()) == ["D", "E"]
    assert sorted((str(r.symbol), r.reasons) for r in rejected.collect()) == [
        ("A", ["duplicate_key"]), ("A", ["duplicate_key"]), ("A", ["null_key"]), ("B", ["close_out_of_range"]), ("C", ["close_out_of_range"]),
        ("None", ["null_key"]), ("TOO-LONG-SYMBOL-XY", ["symbol_too_long"])]
    rows = rows.dropDuplicates(["symbol"])
    assets = spark.createDataFrame([("A",)], "symbol string")
    ok, orphans = validate.check_asset_references(rows.where("symbol is not null"), assets)
    assert ok.count() == 1 and sorted(r.symbol for r in orphans.collect()) == ["B", "C", "D", "E", "TOO-LONG-SYMBOL-XY"]


def test_load_counts_and_trailing_scans(spark, sf0001):
    counts = validate.load_counts(daily.backfill_daily_bars(spark, sf0001), ["symbol"])
    total = counts.where("symbol is null").first().rows
    assert total == daily.backfill_daily_bars(spark, sf0001).count()
    minutes = daily.scan_minute_history(spark, sf0001)
    days = spark.read.parquet(f"{sf0001}/minute_bars.parquet").selectExpr("symbol", "date(substring(timestamp, 1, 10)) d")
    last = {r.symbol: r.d for r in days.where("d <= date'2026-06-26'").groupBy("symbol").agg({"d": "max"}).toDF("symbol", "d").collect()}
    shown = minutes.select("symbol", "trade_date").distinct().collect()
    assert shown and all(last[r.symbol] == r.trade_date for r in shown)


def test_feed_articles_published_per_topic(spark, sf0001, scratch_dir):
    from marketlens.plans import feeds
    routed = feeds.publish_feed_articles(spark, sf0001, location=f"{scratch_dir}/topics")
    per_topic = {r.topic: r["count"] for r in routed.groupBy("topic").count().collect()}
    for topic, count in per_topic.items():
        folder = f"{scratch_dir}/topics/topic={topic}"
        lines = [json.loads(line) for name in os.listdir(folder) if name.endswith(".txt")
                 for line in open(os.path.join(folder, name), encoding="utf-8")]
        assert len(lines) == count
        assert all(list(m) == ["source", "title", "summary", "link", "published"] for m in lines)


def test_audit_counts_every_rule_and_keeps_offending_rows(spark, scratch_dir):
    assets = spark.createDataFrame([("A", "n" * 129, "s" * 65), ("B", "b", None), ("B", "b", None), (None, "c", None)], "symbol string, name string, sector string")
    bars = spark.createDataFrame([("A", None, 1e11, 1e12), ("X", None, 1.0, 2.0)], "symbol string, trade_date date, open double, close double")
    report = {(r.table_name, r.rule): r.rows for r in audit.audit_tables({"assets": assets, "daily_bars": bars}, f"{scratch_dir}/found").collect()}
    assert report == {("assets", "null_key"): 1, ("assets", "duplicate_key"): 2, ("assets", "too_long"): 1, ("assets", "price_out_of_range"): 0,
                      ("assets", "unknown_symbol"): 0, ("daily_bars", "null_key"): 2, ("daily_bars", "duplicate_key"): 0, ("daily_bars", "too_long"): 0,
                      ("daily_bars", "price_out_of_range"): 1, ("daily_bars", "unknown_symbol"): 1}
    found = spark.read.parquet(f"{scratch_dir}/found/daily_bars").where("symbol = 'A'").first()
    assert found.reasons == ["close_out_of_range", "null_key", "open_out_of_range"]


def test_keywords_that_begin_alike_give_few_candidates(spark):
    names = [f"global holding {n:04x}" for n in range(0, 60_000, 29)] + ["ab", "x", "abc"]
    aliases = spark.createDataFrame([(f"S{i}", n) for i, n in enumerate(names)], "symbol string, keyword string")
    entities = [f"the global holding {n:04x} group" for n in range(0, 60_000, 290)] + ["global holding", "xyz", "", "drab", "zabc", "globa"]
    articles = spark.createDataFrame([(str(i), [e]) for i, e in enumerate(entities)], "link string, entities array<string>")
    found = {r.link: r.symbols for r in linking.link_symbols(articles, aliases).collect()}
    assert found == {str(i): sorted(f"S{k}" for k, n in enumerate(names) if n in e) for i, e in enumerate(entities)}
    assert linking.candidates(articles, aliases).count() < 0.05 * len(names) * len(entities)
