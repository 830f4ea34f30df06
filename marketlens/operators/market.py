"""Market and asset queries over the keyed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.time import instant
from marketlens.operators.decode import truncate_volume
from marketlens.operators.ordering import with_position

# Display order: Unicode root collation at primary strength (case and accents ignored,
# punctuation before digits before letters), then code points to break ties.
DISPLAY_COLLATION = "UNICODE_CI_AI"


def display_order(column: str) -> list[Column]:
    """Sort keys of a column in display order."""
    return [F.collate(F.col(column), DISPLAY_COLLATION), F.col(column)]


def latest_bars(minute_bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Each tracked symbol's last one-minute bar, shaped as a quote message.

    The latest instant (read with its offset) wins, then the latest fetch. Prices stay doubles
    with NaN as NULL; volume is truncated toward zero. A symbol without bars gives no row.
    The per-symbol maximum combines partially before the shuffle, so a symbol with most of
    the bars costs no more than the others.
    """
    tracked = minute_bars.join(universe.select("symbol"), "symbol", "left_semi")
    order = F.struct(instant(F.col("timestamp")).alias("at"), F.col("fetched_at"))
    values = F.struct(
        F.col("timestamp"),
        *[F.when(~F.isnan(c), F.col(c)).alias(c.lower()) for c in ("Open", "High", "Low", "Close")],
        truncate_volume(F.col("Volume")).alias("volume"))
    return (tracked.groupBy("symbol").agg(F.max_by(values, order).alias("_v"))
            .select("symbol", "_v.timestamp", "_v.open", "_v.high", "_v.low", "_v.close", "_v.volume"))


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Per symbol, ts and close of its quote with the greatest ts (a NULL close stays)."""
    return (quotes.groupBy("symbol")
            .agg(F.max_by(F.struct("close", "ts"), F.col("ts")).alias("_q"))
            .select("symbol", "_q.close", "_q.ts"))


def latest_accepted_quotes(updates: DataFrame) -> DataFrame:
    """Per symbol, ts and close of the latest quote straight from accepted messages.

    The greatest (ts, arrival) of a symbol is its latest key's last write, so this equals
    ``latest_quotes`` of the merged table without first merging every key: the maximum
    combines inside each task, and one row per symbol and task crosses the shuffle.
    """
    return (updates.groupBy("symbol")
            .agg(F.max(F.struct("ts", "_arrival", "close")).alias("_q"))
            .select("symbol", "_q.close", "_q.ts"))


def overview_rows(assets: DataFrame, latest: DataFrame) -> DataFrame:
    """Assets with their latest (close, ts), ordered by type then symbol in display order."""
    return (assets.select("symbol", "name", "type").join(latest, "symbol")
            .select("symbol", "name", "type", "close", "ts")
            .orderBy(*display_order("type"), *display_order("symbol")))


def market_overview(assets: DataFrame, quotes: DataFrame) -> DataFrame:
    """Latest quote of every asset that has quotes, with name and type, ordered by type then
    symbol in display order. Quotes of unknown symbols are ignored."""
    return overview_rows(assets, latest_quotes(quotes))


def list_assets(assets: DataFrame) -> DataFrame:
    """(position, symbol, name) in display order of the symbol."""
    return (with_position(assets.select("symbol", "name"), display_order("symbol"))
            .select("position", "symbol", "name").orderBy("position"))


def current_trend(measures: DataFrame) -> DataFrame:
    """Each symbol's greatest trade_date and the trend on that date."""
    return (measures.groupBy("symbol")
            .agg(F.max_by(F.struct("trade_date", "trend"), F.col("trade_date")).alias("_m"))
            .select("symbol", "_m.trade_date", "_m.trend"))


def asset_snapshot(assets: DataFrame, measures: DataFrame) -> DataFrame:
    """Each measured asset's indicators on its latest date, with its name and type."""
    latest = (measures.groupBy("symbol")
              .agg(F.max_by(F.struct("trade_date", "trend", "volatility_30", "sma_20", "sma_50"),
                            F.col("trade_date")).alias("_m"))
              .select("symbol", "_m.*"))
    return (assets.select("symbol", "name", "type").join(latest, "symbol")
            .select("symbol", "name", "type", "trade_date", "trend", "volatility_30", "sma_20", "sma_50"))


def market_overview_with_trend(overview: DataFrame, trends: DataFrame) -> DataFrame:
    """Overview rows with the symbol's current trend and its date; NULL without measures."""
    extra = trends.select("symbol", "trend", F.col("trade_date").alias("trend_date"))
    return (overview.join(extra, "symbol", "left")
            .select("symbol", "name", "type", "close", "ts", "trend", "trend_date")
            .orderBy(*display_order("type"), *display_order("symbol")))


def _chosen(df: DataFrame, symbols: list[str] | None) -> DataFrame:
    return df if symbols is None else df.where(F.col("symbol").isin(list(symbols)))


def price_history(daily_bars: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """(symbol, trade_date, close, volume) of the chosen symbols, by symbol then date."""
    return (_chosen(daily_bars, symbols).select("symbol", "trade_date", "close", "volume")
            .orderBy("symbol", "trade_date"))


def measure_history(measures: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """(symbol, trade_date, sma_20, sma_50, volatility_30, trend), by symbol then date."""
    return (_chosen(measures, symbols)
            .select("symbol", "trade_date", "sma_20", "sma_50", "volatility_30", "trend")
            .orderBy("symbol", "trade_date"))


def asset_detail(daily_bars: DataFrame, measures: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Bars of the chosen symbols with the indicators of the same date; prices without
    indicators still appear, indicators without a bar do not."""
    bars = _chosen(daily_bars, symbols).select("symbol", "trade_date", "close", "volume")
    ind = _chosen(measures, symbols).select("symbol", "trade_date", "sma_20", "sma_50", "volatility_30", "trend")
    return (bars.join(ind, ["symbol", "trade_date"], "left")
            .select("symbol", "trade_date", "close", "volume", "sma_20", "sma_50", "volatility_30", "trend")
            .orderBy("symbol", "trade_date"))
