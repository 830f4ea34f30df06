"""Judging signals against prices: trend labels, expected impacts and the models that state them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.prompts import EVENT_TYPES, IMPACTS
from marketlens.operators.measures import BULLISH


def asset_class_risk(measures: DataFrame, universe: DataFrame) -> DataFrame:
    """Per asset class and date: symbols measured, their median volatility and the share that is rising."""
    return (measures.join(universe.select("symbol", "asset_class"), "symbol")
            .groupBy("asset_class", "trade_date")
            .agg(F.count(F.lit(1)).alias("symbols"), F.median(F.col("volatility_30").cast("double")).alias("median_volatility"),
                 (F.count_if(F.col("trend") == BULLISH) / F.count(F.lit(1))).alias("rising_share")))


def backtest_trend(measures: DataFrame) -> DataFrame:
    """Per symbol: the return of holding it only after bullish rows, against holding it always.

    A missing return counts as 0 and trading costs nothing. ``max_drawdown`` is the strategy's greatest
    fall below its highest value so far. A symbol has one row per trading date, which bounds the window.
    """
    rows = Window.partitionBy("symbol").orderBy("trade_date")
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gain = F.coalesce(F.col("log_return").cast("double"), F.lit(0.0))
    held = F.coalesce(F.lag("trend").over(rows) == BULLISH, F.lit(False))
    steps = (measures.select("symbol", "trade_date", "trend", gain.alias("gain"), held.alias("held"))
             .withColumn("earned", F.when(F.col("held"), F.col("gain")).otherwise(0.0))
             .withColumn("curve", F.sum("earned").over(so_far))
             .withColumn("peak", F.greatest(F.lit(0.0), F.max("curve").over(so_far))))
    return steps.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"), F.count_if((F.col("trend") == BULLISH) & ~F.col("held")).alias("entries"),
        F.expm1(F.sum("gain")).alias("hold_return"), F.expm1(F.sum("earned")).alias("strategy_return"),
        F.max(1 - F.exp(F.col("curve") - F.col("peak"))).alias("max_drawdown"))


def utc_date(instant: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def price_reactions(events: DataFrame, bars: DataFrame) -> DataFrame:
    """``events(symbol, news_date, impact, ...)`` with the closes around each date and whether the impact came true.

    Adds before_date, before_close, after_date, after_close, reaction and as_expected. The asked dates are
    put among the bars of their symbol, where a window reads off the neighbours; it holds one row per
    symbol and date, however many events share them.
    """
    closes = bars.where(F.col("close") > 0).select(
        "symbol", F.col("trade_date").alias("news_date"), F.struct("trade_date", "close").alias("bar"))
    asked = events.select("symbol", "news_date").distinct().withColumn("bar", F.lit(None).cast(closes.schema["bar"].dataType))
    days = closes.unionByName(asked).groupBy("symbol", "news_date").agg(F.max("bar").alias("bar"))
    neighbour = lambda order: F.last("bar", ignorenulls=True).over(
        Window.partitionBy("symbol").orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    around = days.select("symbol", "news_date", neighbour(F.col("news_date").asc()).alias("before"),
                         neighbour(F.col("news_date").desc()).alias("after"))
    reaction = F.ln(F.col("after.close").cast("double") / F.col("before.close").cast("double"))
    complete = F.col("before").isNotNull() & F.col("after").isNotNull()
    return (events.join(around, ["symbol", "news_date"], "left")
            .withColumn("reaction", F.when(complete, reaction))
            .withColumns({
                "before_date": F.col("before.trade_date"), "before_close": F.col("before.close"),
                "after_date": F.col("after.trade_date"), "after_close": F.col("after.close"),
                "as_expected": F.when(F.col("impact") == "hausse", F.col("reaction") > 0)
                .when(F.col("impact") == "baisse", F.col("reaction") < 0)})
            .drop("before", "after"))


def has_valid_labels(event_type: Column, impact: Column) -> Column:
    """Whether both labels are among those that the model was offered."""
    return F.coalesce(event_type.isin(*EVENT_TYPES) & impact.isin(*IMPACTS), F.lit(False))


def model_scores(replies: DataFrame, parsed: DataFrame, judged: DataFrame) -> DataFrame:
    """Per model: replies, usable and valid ones, and how many of its judged forecasts came true."""
    usable = parsed.groupBy("model").agg(
        F.count(F.lit(1)).alias("usable"), F.count_if(has_valid_labels(F.col("event_type"), F.col("impact"))).alias("valid"))
    hits = (judged.where(F.col("as_expected").isNotNull()).groupBy("model")
            .agg(F.count(F.lit(1)).alias("judged"), F.count_if("as_expected").alias("correct")))
    return (replies.groupBy("model").agg(F.count(F.lit(1)).alias("replies")).join(usable, "model", "left").join(hits, "model", "left")
            .na.fill(0, ["usable", "valid", "judged", "correct"])
            .select("model", "replies", "usable", "valid", "judged", "correct",
                    F.try_divide("correct", "judged").alias("hit_rate")))
