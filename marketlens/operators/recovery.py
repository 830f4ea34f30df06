"""Filling gaps of the quotes table from the vendor's one-minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.time import to_utc
from marketlens.operators import validate
from marketlens.operators.decode import QUOTE_PRICES, price_out_of_range, to_price, truncate_volume
from marketlens.operators.merge import QUOTE_VALUES

MINUTE = 60


def checked_bars(minute_bars: DataFrame, universe: DataFrame, assets: DataFrame) -> DataFrame:
    """The tracked symbols' bars as quotes, with ``reasons``: bad_timestamp, price_out_of_range, unknown_symbol."""
    tracked = minute_bars.join(universe.select("symbol").distinct(), "symbol", "left_semi")
    marked = validate.mark_assets(tracked, assets).withColumn("ts", to_utc(F.col("timestamp")))
    prices = {name: F.col(name.capitalize()) for name in QUOTE_PRICES}
    far = F.lit(False)
    for price in prices.values():
        far |= F.coalesce(price_out_of_range(price), F.lit(False))
    return marked.select(
        "symbol", "timestamp", "ts", *[to_price(price).alias(name) for name, price in prices.items()],
        truncate_volume(F.col("Volume")).alias("volume"), "fetched_at",
        validate.reasons_array((~F.col("is_asset"), "unknown_symbol"), (F.col("ts").isNull(), "bad_timestamp"), (far, "price_out_of_range")).alias("reasons"))


def latest_fetch(bars: DataFrame) -> DataFrame:
    """One quote per symbol and ts: the values of the latest fetch, NULLs included, and its time as ``ingested_at``."""
    order = F.struct("fetched_at", *QUOTE_VALUES)
    return bars.groupBy("symbol", "ts").agg(F.max(order).alias("_v")).select(
        "symbol", "ts", *[F.col("_v")[name].alias(name) for name in QUOTE_VALUES], F.col("_v.fetched_at").alias("ingested_at"))


def missed_quotes(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """The ``bars`` in whose minute, from ts until less than 60 seconds later, ``quotes`` has no row of the symbol.

    Such a minute touches at most two minutes of the clock. The quotes are therefore reduced to the first and last of
    each clock minute, and two equal joins replace a join on ranges.
    """
    second = lambda ts: F.unix_seconds(ts.cast("timestamp"))
    minute = lambda at: F.floor(at / MINUTE)
    at = second(F.col("ts"))
    held = quotes.select("symbol", at.alias("at")).groupBy("symbol", minute(F.col("at")).alias("minute")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    same = held.select("symbol", "minute", "last")
    following = held.select("symbol", (F.col("minute") - 1).alias("minute"), F.col("first").alias("next"))
    taken = (F.col("last") >= F.col("at")) | (F.col("next") < F.col("at") + MINUTE)
    return (bars.withColumn("at", at).withColumn("minute", minute(F.col("at")))
            .join(same, ["symbol", "minute"], "left").join(following, ["symbol", "minute"], "left")
            .where(~F.coalesce(taken, F.lit(False))).select(*bars.columns))
