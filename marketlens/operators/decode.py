"""Typing of raw messages and vendor records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import json as J
from marketlens.functions.time import local_date, to_utc

QUOTE_PRICES = ("open", "high", "low", "close")


def message_text(value: Column) -> Column:
    """Message bytes read as UTF-8 text."""
    return value.cast("string")


def decode_quote_fields(messages: DataFrame, *carry: str) -> DataFrame:
    """Envelope columns plus the seven quote fields and the facts validation needs; ``carry`` is passed through.

    A value that is not exactly one JSON object gives NULL in all seven fields; a missing
    field, JSON null or a value of the wrong type gives NULL in that field. Unknown fields
    are ignored; text is neither trimmed nor case-folded.
    """
    # The parsed value is its own column, so each message is parsed once for all fields.
    parsed = J.with_strict_object(messages.select(
        "topic", "partition", "offset", "timestamp", *carry, message_text(F.col("value")).alias("_value")), F.col("_value"), "_obj")
    obj, at = F.col("_obj"), J.IN_ARRAY
    volume_kind = J.field_type(obj, "volume", at)
    # The parser drops zeros after the point, so 12345.0 is told from 12345 by its text. A flat object without
    # escapes has it behind the only "volume"; for others the field is looked up.
    flat = F.col("_value").rlike(r'^[^{\\]*\{[^{\\]*$')
    text = F.when(flat, F.regexp_extract("_value", r'"volume"\s*:\s*([^\s,}]+)', 1)).otherwise(F.get_json_object("_value", "$.volume"))
    whole = J.is_integer_type(volume_kind) & text.rlike(r"^-?\d+$")
    volume = F.when(whole, J.integer_field(obj, "volume", at))
    return parsed.select(
        "topic", "partition", "offset", "timestamp", *carry,
        obj.isNotNull().alias("is_object"),
        J.string_field(obj, "symbol", at).alias("symbol"),
        J.string_field(obj, "timestamp", at).alias("quote_time"),
        *[J.number_field(obj, p, at).alias(p) for p in QUOTE_PRICES],
        volume.alias("volume"),
        (volume_kind.isNotNull() & (volume_kind != "VOID") & volume.isNull()).alias("volume_not_integer"),
    )


def decode_quotes(messages: DataFrame) -> DataFrame:
    """Message bytes -> partition, offset and the seven typed quote fields."""
    return decode_quote_fields(messages).select(
        "partition", "offset", "symbol", F.col("quote_time").alias("timestamp"),
        *QUOTE_PRICES, "volume")


def to_price(value: Column) -> Column:
    """A double price as decimal(14,4), rounded half-up; NULL for NaN or 1e10 and beyond."""
    return F.when(~F.isnan(value), value.try_cast(schemas.PRICE_TYPE))


def price_out_of_range(value: Column) -> Column:
    """True when a present, non-NaN price does not fit decimal(14,4) after rounding."""
    return value.isNotNull() & ~F.isnan(value) & value.try_cast(schemas.PRICE_TYPE).isNull()


def truncate_volume(value: Column) -> Column:
    """A double volume truncated toward zero to a long; NULL for NaN."""
    return F.when(~F.isnan(value), F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value)).try_cast("long"))


def decode_news(messages: DataFrame) -> DataFrame:
    """Article messages -> typed articles with their category and ingestion time.

    Only values that are exactly one JSON object give a row. Fields are kept as text, NULL
    when absent or null; ``link_is_text`` tells whether the link is a JSON string.
    """
    return news_fields(messages).where(F.col("is_object")).drop("is_object")


def news_fields(messages: DataFrame) -> DataFrame:
    """Every article message with ``is_object``, its fields as text and ``link_is_text``, in
    one pass, so accepted and rejected messages come from the same scan without a join."""
    categories = F.create_map(*[F.lit(x) for pair in schemas.NEWS_CATEGORIES.items() for x in pair])
    at = J.IN_ARRAY
    staged = messages.select("topic", "partition", "offset", "timestamp", "value")
    return (J.with_strict_object(staged, message_text(F.col("value")), "obj")
            .select(
                F.col("obj").isNotNull().alias("is_object"),
                "topic", "partition", "offset",
                *[J.text_field(F.col("obj"), k, at).alias(k) for k in ("source", "title", "summary", "link", "published")],
                F.try_element_at(categories, F.col("topic")).alias("category"),
                F.col("timestamp").alias("ingested_at"),
                F.coalesce(J.field_type(F.col("obj"), "link", at) == "STRING", F.lit(False)).alias("link_is_text"),
            ))


def normalize_assets(profiles: DataFrame) -> DataFrame:
    """Vendor profile snapshots -> asset attributes.

    shortName becomes name and quoteType type; NULL name, type, currency or exchange become
    ''; NULL sector, industry and country stay NULL. Nothing is trimmed or case-folded.
    """
    blank = F.lit("")
    return profiles.select(
        "symbol", "fetched_at",
        F.coalesce(F.col("shortName"), blank).alias("name"),
        F.coalesce(F.col("quoteType"), blank).alias("type"),
        "sector", "industry", "country",
        F.coalesce(F.col("currency"), blank).alias("currency"),
        F.coalesce(F.col("exchange"), blank).alias("exchange"),
    )


def normalize_daily_bars(history: DataFrame, *carry: str) -> DataFrame:
    """Vendor daily bars -> typed rows dated by the exchange-local date in the text; the
    ``carry`` columns are passed through unchanged."""
    return history.select(
        "symbol",
        local_date(F.col("timestamp")).alias("trade_date"),
        to_price(F.col("Open")).alias("open"),
        to_price(F.col("High")).alias("high"),
        to_price(F.col("Low")).alias("low"),
        to_price(F.col("Close")).alias("close"),
        truncate_volume(F.col("Volume")).alias("volume"),
        "fetched_at", *carry,
    )


def quote_timestamps_utc(decoded: DataFrame) -> DataFrame:
    """Decoded quotes with a timestamp -> the UTC instant in whole seconds as ts."""
    return (decoded.where(F.col("timestamp").isNotNull())
            .select("partition", "offset", "timestamp", to_utc(F.col("timestamp")).alias("ts")))
