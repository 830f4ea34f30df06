"""Daily history -> daily_bars -> measures, and the asset views over them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.time import local_date
from marketlens.operators import decode, market, measures, merge, validate
from marketlens.plans.assets import known_symbols, load_assets
from marketlens.plans.inputs import table

AS_OF = date(2026, 6, 26)


def scan_market_history(spark: SparkSession, folder: str, as_of: date = AS_OF, months: int = 3) -> DataFrame:
    """Vendor daily bars of tracked symbols dated after ``as_of`` minus ``months`` calendar
    months (day clamped to the month's end) and up to ``as_of``; rows copied unchanged.

    The text of an ISO date-time sorts like its date, so a loose range on the raw text is
    added for the Parquet reader to skip row groups; the exact test is on the written date.
    """
    start = F.add_months(F.lit(as_of), -months)
    history = table(spark, folder, "daily_history")
    universe = table(spark, folder, "universe").select("symbol")
    loose = (F.col("timestamp") >= F.lit(f"{as_of.year - (months // 12) - 1:04d}")) & (
        F.col("timestamp") < F.lit(date.fromordinal(as_of.toordinal() + 1).isoformat() + "~"))
    return (history.where(loose)
            .withColumn("trade_date", local_date(F.col("timestamp")))
            .where((F.col("trade_date") > start) & (F.col("trade_date") <= F.lit(as_of)))
            .join(universe, "symbol", "left_semi")
            .select("symbol", "timestamp", "trade_date", "Open", "High", "Low", "Close", "Volume", "fetched_at"))


def scan_minute_history(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Vendor minute bars of each tracked symbol's last trading day up to ``as_of`` (dates as written,
    offset ignored); rows copied unchanged."""
    universe = table(spark, folder, "universe").select("symbol")
    bars = (table(spark, folder, "minute_bars").withColumn("trade_date", local_date(F.col("timestamp")))
            .where(F.col("trade_date") <= F.lit(as_of)).join(universe, "symbol", "left_semi"))
    last = bars.groupBy("symbol").agg(F.max("trade_date").alias("trade_date"))
    return bars.join(last, ["symbol", "trade_date"], "left_semi").select(
        "symbol", "timestamp", "trade_date", "Open", "High", "Low", "Close", "Volume", "fetched_at")


def normalize_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every vendor daily bar typed, dated by its exchange-local date."""
    return decode.normalize_daily_bars(table(spark, folder, "daily_history"))


def _tracked_history(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor daily bars of tracked symbols with ``is_asset`` and ``out_of_range``."""
    tracked = table(spark, folder, "daily_history").join(table(spark, folder, "universe").select("symbol"), "symbol", "left_semi")
    beyond = F.lit(False)
    for c in ("Open", "High", "Low", "Close"):
        beyond = beyond | decode.price_out_of_range(F.col(c))
    return validate.mark_assets(tracked.withColumn("out_of_range", beyond), known_symbols(spark, folder))


def checked_history(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily history of tracked symbols with a rejection ``reason`` or NULL."""
    rows = decode.normalize_daily_bars(_tracked_history(spark, folder), "is_asset", "out_of_range")
    reason = F.when(~F.col("is_asset"), F.lit("unknown_symbol")).when(F.col("out_of_range"), F.lit("price_out_of_range"))
    return rows.withColumn("reason", reason).drop("is_asset", "out_of_range")


def daily_bar_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked vendor bars that the backfill refuses to store, repeated rows included, with every reason."""
    reasons = validate.reasons_array((~F.col("is_asset"), "unknown_symbol"), (F.col("out_of_range"), "price_out_of_range"))
    return (_tracked_history(spark, folder).select("symbol", "timestamp", "fetched_at", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def daily_bars_state(spark: SparkSession, folder: str) -> DataFrame:
    """daily_bars with the fetch time of each row's winning update."""
    accepted = checked_history(spark, folder).where(F.col("reason").isNull()).drop("reason")
    return merge.upsert_daily_bars(None, accepted)


def backfill_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """daily_bars keyed by (symbol, trade_date): the latest fetch of each key wins."""
    return daily_bars_state(spark, folder).select(*schemas.DAILY_BARS.fieldNames())


def daily_bar_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bars per symbol plus a total row whose symbol is NULL."""
    return backfill_daily_bars(spark, folder).rollup("symbol").agg(F.count(F.lit(1)).alias("bars"))


def compute_daily_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The measures table: all daily indicators of every stored bar, rounded to the stored types."""
    return measures.compute_measures(backfill_daily_bars(spark, folder))


def log_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Daily log return of every stored bar."""
    return measures.log_returns(backfill_daily_bars(spark, folder))


def rolling_volatility(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """Rolling sample volatility of log returns over the last ``n`` bars."""
    return measures.rolling_volatility(backfill_daily_bars(spark, folder), n)


def moving_averages(spark: SparkSession, folder: str, sizes: tuple[int, ...] = (20, 50)) -> DataFrame:
    """Unrounded moving averages of close over the given bar counts."""
    return measures.moving_averages(backfill_daily_bars(spark, folder), sizes)


def average_volume(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Mean volume over the last ``n`` bars, truncated."""
    return measures.average_volume(backfill_daily_bars(spark, folder), n)


def trend_labels(spark: SparkSession, folder: str, short: int = 20, long: int = 50) -> DataFrame:
    """Bullish or bearish label of every bar from its short and long averages."""
    return measures.trend_labels(backfill_daily_bars(spark, folder), short, long)


def current_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's trend on its latest measured date."""
    return market.current_trend(compute_daily_measures(spark, folder))


def asset_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each asset's trend, volatility and averages on its latest measured date."""
    return market.asset_snapshot(load_assets(spark, folder), compute_daily_measures(spark, folder))


def price_history(spark: SparkSession, folder: str, symbols: list[str] | None = None) -> DataFrame:
    """Close and volume history of the chosen symbols."""
    return market.price_history(backfill_daily_bars(spark, folder), symbols)


def measure_history(spark: SparkSession, folder: str, symbols: list[str] | None = None) -> DataFrame:
    """Averages, volatility and trend history of the chosen symbols."""
    return market.measure_history(compute_daily_measures(spark, folder), symbols)


def asset_detail(spark: SparkSession, folder: str, symbols: list[str] | None = None) -> DataFrame:
    """Prices of the chosen symbols with the indicators of the same date."""
    return market.asset_detail(backfill_daily_bars(spark, folder), compute_daily_measures(spark, folder), symbols)


# DuckDB statement of daily_bars: tracked, known and in-range rows, the latest fetch per key.
DAILY_BARS_SQL = """
WITH assets AS ({assets}),
typed AS (
  SELECT h.symbol, try_cast(substr(h.timestamp, 1, 10) AS DATE) AS trade_date,
         round(try_cast(Open AS DECIMAL(38,10)), 4) AS open,
         round(try_cast(High AS DECIMAL(38,10)), 4) AS high,
         round(try_cast(Low AS DECIMAL(38,10)), 4) AS low,
         round(try_cast(Close AS DECIMAL(38,10)), 4) AS close,
         try_cast(trunc(Volume) AS BIGINT) AS volume, fetched_at
  FROM daily_history h
  WHERE h.symbol IN (SELECT symbol FROM universe) AND h.symbol IN (SELECT symbol FROM assets)
),
ok AS (
  SELECT * FROM typed
  WHERE coalesce(abs(open) < 1e10, true) AND coalesce(abs(high) < 1e10, true)
    AND coalesce(abs(low) < 1e10, true) AND coalesce(abs(close) < 1e10, true)
)
SELECT symbol, trade_date, open, high, low, close, volume
FROM ok
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
                           ORDER BY fetched_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                                    close DESC NULLS LAST, volume DESC NULLS LAST) = 1
"""

# DuckDB statement of the measures over daily_bars. Means are rounded half-up in integer
# arithmetic and mean volume is truncated, since DuckDB's decimal mean is a double.
MEASURES_SQL = """
WITH bars AS ({bars}),
r AS (
  SELECT *, CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close::DOUBLE / lag(close) OVER w) END AS lr,
         sum(close * 10000) OVER w20 AS s20, count(close) OVER w20 AS n20,
         sum(close * 10000) OVER w50 AS s50, count(close) OVER w50 AS n50,
         CAST(sum(volume) OVER w20 AS HUGEINT) AS v20, count(volume) OVER w20 AS nv20
  FROM bars
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date),
         w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT symbol, trade_date, round(lr, 8)::DECIMAL(12,8) AS log_return,
       round(stddev_samp(lr) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 8)::DECIMAL(12,8) AS volatility_30,
       CASE WHEN n20 > 0 THEN ((2 * s20::HUGEINT + n20) // (2 * n20)) / 10000.0 END::DECIMAL(14,4) AS sma_20,
       CASE WHEN n50 > 0 THEN ((2 * s50::HUGEINT + n50) // (2 * n50)) / 10000.0 END::DECIMAL(14,4) AS sma_50,
       CASE WHEN nv20 > 0 THEN trunc(v20::DOUBLE / nv20)::BIGINT END AS volume_ma_20,
       CASE WHEN s20 * n50 > s50 * n20 THEN 'haussiere' ELSE 'baissiere' END AS trend
FROM r
"""


# DuckDB statement of the unrounded indicators over daily_bars ``{bars}``.
INDICATORS_SQL = """
WITH bars AS ({bars}),
r AS (
  SELECT *, CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close::DOUBLE / lag(close) OVER w) END AS log_return,
         sum(close) OVER w20 AS s20, count(close) OVER w20 AS n20,
         sum(close) OVER w50 AS s50, count(close) OVER w50 AS n50,
         CAST(sum(volume) OVER w20 AS HUGEINT) AS v20, count(volume) OVER w20 AS nv20
  FROM bars
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date),
         w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT symbol, trade_date, log_return,
       stddev_samp(log_return) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volatility,
       CASE WHEN n20 > 0 THEN s20::DOUBLE / n20 END AS sma_20, CASE WHEN n50 > 0 THEN s50::DOUBLE / n50 END AS sma_50,
       CASE WHEN nv20 > 0 THEN trunc(v20::DOUBLE / nv20)::BIGINT END AS volume_ma,
       CASE WHEN s20 * n50 > s50 * n20 THEN 'haussiere' ELSE 'baissiere' END AS trend
FROM r
"""


def _daily_bars_sql() -> str:
    from marketlens.plans.assets import CURRENT_ASSETS_SQL
    return DAILY_BARS_SQL.replace("{assets}", CURRENT_ASSETS_SQL)


def _measures_sql() -> str:
    return MEASURES_SQL.replace("{bars}", _daily_bars_sql())


# DuckDB statements of the single indicators, over the unrounded ``{indicators}``.
LOG_RETURNS_SQL = "SELECT symbol, trade_date, log_return FROM ({indicators})"
VOLATILITY_SQL = "SELECT symbol, trade_date, volatility FROM ({indicators})"
MOVING_AVERAGES_SQL = "SELECT symbol, trade_date, sma_20, sma_50 FROM ({indicators})"
AVERAGE_VOLUME_SQL = "SELECT symbol, trade_date, volume_ma FROM ({indicators})"
TREND_LABELS_SQL = "SELECT symbol, trade_date, trend FROM ({indicators})"

# DuckDB statement of every vendor daily bar typed, prices rounded half-up to 4 decimals.
TYPED_HISTORY_SQL = """
SELECT symbol, try_cast(substr(timestamp, 1, 10) AS DATE) AS trade_date,
       CASE WHEN abs(round(try_cast(Open AS DECIMAL(38,10)), 4)) < 1e10 THEN round(try_cast(Open AS DECIMAL(38,10)), 4) END AS open,
       CASE WHEN abs(round(try_cast(High AS DECIMAL(38,10)), 4)) < 1e10 THEN round(try_cast(High AS DECIMAL(38,10)), 4) END AS high,
       CASE WHEN abs(round(try_cast(Low AS DECIMAL(38,10)), 4)) < 1e10 THEN round(try_cast(Low AS DECIMAL(38,10)), 4) END AS low,
       CASE WHEN abs(round(try_cast(Close AS DECIMAL(38,10)), 4)) < 1e10 THEN round(try_cast(Close AS DECIMAL(38,10)), 4) END AS close,
       try_cast(trunc(Volume) AS BIGINT) AS volume, fetched_at
FROM daily_history
"""

# DuckDB statement of the tracked vendor bars of the three months up to 2026-06-26.
TRAILING_HISTORY_SQL = """
SELECT symbol, timestamp, try_cast(substr(timestamp, 1, 10) AS DATE) AS trade_date,
       Open, High, Low, Close, Volume, fetched_at
FROM daily_history
WHERE symbol IN (SELECT symbol FROM universe)
  AND try_cast(substr(timestamp, 1, 10) AS DATE) > DATE '2026-03-26'
  AND try_cast(substr(timestamp, 1, 10) AS DATE) <= DATE '2026-06-26'
"""

# DuckDB statement of the bars per symbol over ``{bars}``, with a NULL-symbol total.
BAR_COUNTS_SQL = "SELECT symbol, count(*) AS bars FROM ({bars}) GROUP BY ROLLUP (symbol)"

# DuckDB statement of each symbol's latest measures row, over ``{measures}``.
LATEST_MEASURES_SQL = """
SELECT symbol, trade_date, trend, volatility_30, sma_20, sma_50 FROM ({measures})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1
"""

# DuckDB statement of each symbol's current trend, over ``{latest}``.
CURRENT_TREND_SQL = "SELECT symbol, trade_date, trend FROM ({latest})"

# DuckDB statement of the asset snapshot from ``{assets}`` and ``{latest}``.
ASSET_SNAPSHOT_SQL = """
SELECT a.symbol, a.name, a.type, m.trade_date, m.trend, m.volatility_30, m.sma_20, m.sma_50
FROM ({assets}) a JOIN ({latest}) m ON a.symbol = m.symbol
"""

# DuckDB statements of the history views over ``{bars}`` and ``{measures}``.
PRICE_HISTORY_SQL = "SELECT symbol, trade_date, close, volume FROM ({bars})"
MEASURE_HISTORY_SQL = "SELECT symbol, trade_date, sma_20, sma_50, volatility_30, trend FROM ({measures})"
ASSET_DETAIL_SQL = """
SELECT b.symbol, b.trade_date, b.close, b.volume, m.sma_20, m.sma_50, m.volatility_30, m.trend
FROM ({bars}) b LEFT JOIN ({measures}) m ON b.symbol = m.symbol AND b.trade_date = m.trade_date
"""


def sql_statements() -> dict[str, str]:
    """DuckDB statements of the daily jobs, over the input tables as views."""
    from marketlens.plans.assets import CURRENT_ASSETS_SQL
    bars, measures = _daily_bars_sql(), _measures_sql()
    latest = LATEST_MEASURES_SQL.replace("{measures}", measures)
    indicators = INDICATORS_SQL.replace("{bars}", bars)
    return {
        "log_returns": LOG_RETURNS_SQL.replace("{indicators}", indicators),
        "rolling_volatility": VOLATILITY_SQL.replace("{indicators}", indicators),
        "moving_averages": MOVING_AVERAGES_SQL.replace("{indicators}", indicators),
        "average_volume": AVERAGE_VOLUME_SQL.replace("{indicators}", indicators),
        "trend_labels": TREND_LABELS_SQL.replace("{indicators}", indicators),
        "backfill_daily_bars": bars,
        "compute_daily_measures": measures,
        "normalize_daily_bars": TYPED_HISTORY_SQL,
        "scan_market_history": TRAILING_HISTORY_SQL,
        "daily_bar_counts": BAR_COUNTS_SQL.replace("{bars}", bars),
        "current_trend": CURRENT_TREND_SQL.replace("{latest}", latest),
        "asset_snapshot": ASSET_SNAPSHOT_SQL.replace("{assets}", CURRENT_ASSETS_SQL).replace("{latest}", latest),
        "price_history": PRICE_HISTORY_SQL.replace("{bars}", bars),
        "measure_history": MEASURE_HISTORY_SQL.replace("{measures}", measures),
        "asset_detail": ASSET_DETAIL_SQL.replace("{bars}", bars).replace("{measures}", measures),
    }
