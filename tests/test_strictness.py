"""Feeds that parsers accept are read; numbers and times that only look right are not.

All feeds, links and quotes are made up for these tests.
"""

import pytest
from pyspark.sql import functions as F

from marketlens.functions.time import to_utc
from marketlens.operators.decode import decode_quote_fields
from marketlens.sources.feeds import parse_feeds

RSS = "<rss version='2.0'><channel><title>T</title><item><title>a</title><link>http://l/1</link></item></channel></rss>"
ATOM = ("<feed xmlns='http://www.w3.org/2005/Atom'><title>T</title><entry><title>a</title><link rel='self' href='http://l/self'/>"
        "<link rel='alternate' href='http://l/1'/></entry></feed>")


@pytest.mark.parametrize("body", [
    RSS, ATOM, "﻿" + RSS, "﻿<?xml version='1.0'?>" + ATOM, "<?xml version='1.0'?><?xml-stylesheet href='s.css'?>\n" + RSS,
    "<?xml version='1.0'?>\n<!DOCTYPE rss>\n<!-- c -->" + RSS, "<!DOCTYPE rss [<!ELEMENT rss ANY>]>" + RSS])
def test_valid_feeds_are_read(spark, body):
    docs = spark.createDataFrame([("u", None, 200, body)], "feed_url string, fetched_at timestamp, http_status int, body string")
    assert [(r.source, r.title, r.link) for r in parse_feeds(docs).collect()] == [("T", "a", "http://l/1")]


@pytest.mark.parametrize("body", [RSS[:-20], "<html><rss/></html>", "", "<!-- <rss> -->", None])
def test_broken_feeds_give_nothing(spark, body):
    docs = spark.createDataFrame([("u", None, 200, body)], "feed_url string, fetched_at timestamp, http_status int, body string")
    assert parse_feeds(docs).count() == 0


@pytest.mark.parametrize("written, volume, refused", [
    ("12345", 12345, False), ("-5", -5, False), ("null", None, False), ("12345.0", None, True), ("1e3", None, True),
    ("99999999999999999999", None, True), ('"7"', None, True)])
def test_volume_is_an_integer_or_null(spark, written, volume, refused):
    value = f'{{"symbol": "A", "volume" : {written} }}'
    _assert_volume(spark, value, volume, refused)


@pytest.mark.parametrize("value, volume, refused", [
    ('{"volume": 12345.0, "last": {"volume": 1}}', None, True), ('{"last": {"volume": 1.0}, "volume": 7}', 7, False),
    ('{"vol\\u0075me": 5}', 5, False), ('{"venue": "\\"volume\\": 1,", "volume": 2.0}', None, True)])
def test_volume_is_judged_by_the_field_itself(spark, value, volume, refused):
    _assert_volume(spark, value, volume, refused)


def _assert_volume(spark, value, volume, refused):
    message = spark.createDataFrame([("t", 0, 0, None, value)], "topic string, partition int, offset long, timestamp timestamp, value string")
    row = decode_quote_fields(message.withColumn("value", F.col("value").cast("binary"))).first()
    assert (row.volume, row.volume_not_integer) == (volume, refused)


def test_time_with_a_trailing_line_break_is_refused(spark):
    times = spark.createDataFrame([("2026-05-01T10:00:00Z",), ("2026-05-01T10:00:00Z\n",), ("2026-05-01T10:00:00\n",)], "t string")
    assert [r.u is None for r in times.select(to_utc(F.col("t")).alias("u")).collect()] == [False, True, True]
