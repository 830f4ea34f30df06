"""Daily indicators per symbol over row-count frames.

Every frame is ``partitionBy(symbol).orderBy(trade_date)`` ending at the current row, with no
minimum length, so nothing looks ahead or crosses symbols. All indicators share one window
specification, so Spark sorts the bars once (one exchange, one sort) for all of them. A
symbol's partition holds at most one row per calendar date, which bounds the work per task
regardless of how much data the table holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens import schemas

BULLISH = "haussiere"
BEARISH = "baissiere"


def _by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("trade_date")


def _last(n: int) -> Window:
    return _by_symbol().rowsBetween(-(n - 1), Window.currentRow)


def log_return_col() -> Column:
    """ln(close / previous close); NULL on the first row, a NULL or zero close, or a ratio
    that is not positive. The ratio is an exact decimal division."""
    ratio = F.try_divide(F.col("close"), F.lag("close").over(_by_symbol()))
    return F.when(ratio > 0, F.ln(ratio.cast("double")))


def with_log_returns(bars: DataFrame) -> DataFrame:
    """Bars with their log return column added."""
    return bars.withColumn("log_return", log_return_col())


def volatility_col(n: int = 30) -> Column:
    """Sample standard deviation of the last n rows' log returns; NULL below two returns."""
    return F.stddev_samp("log_return").over(_last(n))


def sma_col(n: int) -> Column:
    """Mean of the non-NULL closes among the last n rows as a decimal, rounded half-up at the
    eighth decimal, which is exact for the stored four decimals when n is at most 50."""
    return F.avg("close").over(_last(n))


def sma_double_col(n: int) -> Column:
    """Unrounded mean of the non-NULL closes among the last n rows, as a double: the exact
    decimal sum divided by the count."""
    return F.try_divide(F.sum("close").over(_last(n)).cast("double"), F.count("close").over(_last(n)))


def trend_exact_col(short: int, long: int) -> Column:
    """'haussiere' when the short mean is strictly above the long one, compared exactly as
    sum_short * count_long > sum_long * count_short; ties and NULLs give 'baissiere'."""
    s_short, n_short = F.sum("close").over(_last(short)), F.count("close").over(_last(short))
    s_long, n_long = F.sum("close").over(_last(long)), F.count("close").over(_last(long))
    above = (n_short > 0) & (n_long > 0) & (s_short * n_long > s_long * n_short)
    return F.when(above, F.lit(BULLISH)).otherwise(F.lit(BEARISH))


def volume_ma_col(n: int = 20) -> Column:
    """Mean of the non-NULL volumes among the last n rows, truncated toward zero."""
    return F.avg("volume").over(_last(n)).cast("long")


def log_returns(bars: DataFrame) -> DataFrame:
    """(symbol, trade_date, log_return) of every bar."""
    return with_log_returns(bars).select("symbol", "trade_date", "log_return")


def rolling_volatility(bars: DataFrame, n: int = 30) -> DataFrame:
    """(symbol, trade_date, volatility) over the last ``n`` bars."""
    return (with_log_returns(bars)
            .select("symbol", "trade_date", volatility_col(n).alias("volatility")))


def moving_averages(bars: DataFrame, sizes: tuple[int, ...] = (20, 50)) -> DataFrame:
    """(symbol, trade_date, sma_<n>...) as unrounded doubles."""
    return bars.select("symbol", "trade_date", *[sma_double_col(n).alias(f"sma_{n}") for n in sizes])


def average_volume(bars: DataFrame, n: int = 20) -> DataFrame:
    """(symbol, trade_date, volume_ma) over the last ``n`` bars."""
    return bars.select("symbol", "trade_date", volume_ma_col(n).alias("volume_ma"))


def trend_labels(bars: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    """(symbol, trade_date, trend) from the exact average comparison."""
    return bars.select("symbol", "trade_date", trend_exact_col(short, long).alias("trend"))


def compute_measures(bars: DataFrame, volatility_rows: int = 30, short: int = 20, long: int = 50,
                     volume_rows: int = 20) -> DataFrame:
    """All indicators in one pass: one row per bar, rounded half-up to the stored types last.

    Trend and volatility use the unrounded values.
    """
    with_returns = with_log_returns(bars.select("symbol", "trade_date", "close", "volume"))
    raw = with_returns.select(
        "symbol", "trade_date", "log_return",
        volatility_col(volatility_rows).alias("volatility"),
        sma_col(short).alias("sma_short"), sma_col(long).alias("sma_long"),
        volume_ma_col(volume_rows).alias("volume_ma"),
        trend_exact_col(short, long).alias("trend"),
    )
    return raw.select(
        "symbol", "trade_date",
        F.col("log_return").cast(schemas.RATIO_TYPE).alias("log_return"),
        F.col("volatility").cast(schemas.RATIO_TYPE).alias("volatility_30"),
        F.col("sma_short").cast(schemas.PRICE_TYPE).alias("sma_20"),
        F.col("sma_long").cast(schemas.PRICE_TYPE).alias("sma_50"),
        F.col("volume_ma").alias("volume_ma_20"),
        "trend",
    )
