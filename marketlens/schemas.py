"""Declared schemas of the raw inputs and of the keyed tables, and the tables' limits."""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "string": T.StringType(), "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(), "double": T.DoubleType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "binary": T.BinaryType(), "boolean": T.BooleanType(),
}


def _type(text: str) -> T.DataType:
    decimal = re.fullmatch(r"decimal\((\d+),(\d+)\)", text)
    if decimal:
        return T.DecimalType(int(decimal.group(1)), int(decimal.group(2)))
    return _SIMPLE[text]


def _struct(ddl: str) -> T.StructType:
    """A flat schema from 'name type, ...' without needing a running session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, kind = part.split(None, 1)
        fields.append(T.StructField(name, _type(kind.strip())))
    return T.StructType(fields)

# Raw inputs, as vendors and brokers deliver them.
UNIVERSE = _struct("symbol string, asset_class string, tracked_since date")
FEEDS = _struct("feed_url string, topic string")
ASSET_PROFILES = _struct(
    "symbol string, fetched_at timestamp, shortName string, quoteType string, sector string, "
    "industry string, country string, currency string, exchange string")
VENDOR_BARS = _struct(
    "symbol string, timestamp string, Open double, High double, Low double, Close double, "
    "Volume double, fetched_at timestamp")
MESSAGES = _struct(
    "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")
FEED_DOCS = _struct("feed_url string, fetched_at timestamp, http_status int, body string")
MODEL_REPLIES = _struct(
    "link string, attempt int, generated_at timestamp, model string, reply string")

EXCHANGE_NOTICES = _struct("exchange string, trade_date date, status string, holiday string, published_at timestamp")

INPUTS = {
    "universe": UNIVERSE,
    "feeds": FEEDS,
    "asset_profiles": ASSET_PROFILES,
    "daily_history": VENDOR_BARS,
    "minute_bars": VENDOR_BARS,
    "quote_messages": MESSAGES,
    "news_messages": MESSAGES,
    "feed_docs": FEED_DOCS,
    "model_replies": MODEL_REPLIES,
    "exchange_notices": EXCHANGE_NOTICES,
}

# Keyed tables.
ASSETS = _struct(
    "symbol string, name string, type string, sector string, industry string, country string, "
    "currency string, exchange string, updated_at timestamp")
QUOTES = _struct(
    "symbol string, ts timestamp_ntz, open decimal(14,4), high decimal(14,4), low decimal(14,4), "
    "close decimal(14,4), volume bigint, ingested_at timestamp")
DAILY_BARS = _struct(
    "symbol string, trade_date date, open decimal(14,4), high decimal(14,4), low decimal(14,4), "
    "close decimal(14,4), volume bigint")
MEASURES = _struct(
    "symbol string, trade_date date, log_return decimal(12,8), volatility_30 decimal(12,8), "
    "sma_20 decimal(14,4), sma_50 decimal(14,4), volume_ma_20 bigint, trend string")
NEWS = _struct(
    "link string, source string, title string, summary string, published string, category string, "
    "ingested_at timestamp")
METADATA = "struct<event_type string, impact string, entities array<string>, location string, summary string>"

# Character limits of the asset table's text columns.
ASSET_LIMITS = {
    "symbol": 16, "name": 128, "type": 20, "sector": 64, "industry": 128,
    "country": 64, "currency": 8, "exchange": 32,
}
SYMBOL_LIMIT = 16

# Prices are stored as decimal(14,4): ten integer digits, so 1e10 and beyond do not fit.
PRICE_TYPE = "decimal(14,4)"
RATIO_TYPE = "decimal(12,8)"

QUOTE_TOPIC = "market.quotes"
# Category of an article by the topic it arrived on.
NEWS_CATEGORIES = {"news.finance": "finance", "news.world": "evenement"}
