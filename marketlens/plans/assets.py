"""The assets dimension: profile snapshots -> one current row per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import decode, linking, market, merge, validate
from marketlens.plans.inputs import table

# Keywords that asset names do not give, for the tracked universe: symbol -> aliases.
MANUAL_ALIASES = {
    "XQC-USD": ["xeqcoin", "xqc"],
    "NOVA-USD": ["nova"],
    "^VX40": ["vx 40", "vx40"],
    "^NRD": ["nordal"],
    "^PXL": ["pxl 225"],
    "^QQX": ["ghost"],
}


def manual_aliases(spark: SparkSession, aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """The manual keyword aliases as a (symbol, keyword) DataFrame."""
    rows = [(s, k) for s, ks in (MANUAL_ALIASES if aliases is None else aliases).items() for k in ks]
    return spark.createDataFrame(rows, "symbol string, keyword string")


def normalize_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile snapshot mapped to asset attributes, repeated rows included."""
    return decode.normalize_assets(table(spark, folder, "asset_profiles"))


def checked_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised snapshots with ``reasons``: the columns over the asset table's limits."""
    snaps = normalize_assets(spark, folder)
    return snaps.withColumn("reasons", validate.length_reasons(snaps, schemas.ASSET_LIMITS))


def asset_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots that break a length limit: (symbol, fetched_at, reasons)."""
    return (checked_snapshots(spark, folder).where(F.size("reasons") > 0)
            .select("symbol", "fetched_at", "reasons"))


def assets_state(spark: SparkSession, folder: str) -> DataFrame:
    """The assets table with its replay marker ``last_fetched_at``."""
    accepted = checked_snapshots(spark, folder).where(F.size("reasons") == 0).drop("reasons")
    return merge.upsert_assets(None, accepted)


def load_assets(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per symbol; updated_at moves only when an attribute changes."""
    return assets_state(spark, folder).select(*schemas.ASSETS.fieldNames())


def known_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """The symbols of the assets table, without working out their attributes."""
    return checked_snapshots(spark, folder).where(F.size("reasons") == 0).select("symbol").distinct()


def list_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Assets numbered in display order of their symbols."""
    return market.list_assets(load_assets(spark, folder))


def build_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """(symbol, keyword) for matching article entities to assets."""
    return linking.build_aliases(load_assets(spark, folder), manual_aliases(spark))


# DuckDB statement of the current assets table, over the input tables as views.
CURRENT_ASSETS_SQL = """
WITH snaps AS (
  SELECT DISTINCT symbol, fetched_at,
         coalesce(shortName, '') AS name, coalesce(quoteType, '') AS type, sector, industry, country,
         coalesce(currency, '') AS currency, coalesce(exchange, '') AS exchange
  FROM asset_profiles
),
ok AS (
  SELECT * FROM snaps
  WHERE length(symbol) <= 16 AND length(name) <= 128 AND length(type) <= 20
    AND coalesce(length(sector), 0) <= 64 AND coalesce(length(industry), 0) <= 128
    AND coalesce(length(country), 0) <= 64 AND length(currency) <= 8 AND length(exchange) <= 32
),
seq AS (
  SELECT *, (name IS DISTINCT FROM lag(name) OVER w OR type IS DISTINCT FROM lag(type) OVER w
             OR sector IS DISTINCT FROM lag(sector) OVER w OR industry IS DISTINCT FROM lag(industry) OVER w
             OR country IS DISTINCT FROM lag(country) OVER w OR currency IS DISTINCT FROM lag(currency) OVER w
             OR exchange IS DISTINCT FROM lag(exchange) OVER w
             OR row_number() OVER w = 1) AS changed
  FROM ok WINDOW w AS (PARTITION BY symbol ORDER BY fetched_at)
)
SELECT symbol, name, type, sector, industry, country, currency, exchange,
       max(fetched_at) FILTER (WHERE changed) OVER (PARTITION BY symbol) AS updated_at
FROM seq
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC) = 1
"""

# DuckDB statement of the snapshots that break a length limit, with their reasons.
OVERLONG_SNAPSHOTS_SQL = """
SELECT symbol, fetched_at, reasons FROM (
  SELECT symbol, fetched_at, list_sort(list_filter([
      CASE WHEN length(coalesce(country, '')) > 64 THEN 'country_too_long' END,
      CASE WHEN length(coalesce(currency, '')) > 8 THEN 'currency_too_long' END,
      CASE WHEN length(coalesce(exchange, '')) > 32 THEN 'exchange_too_long' END,
      CASE WHEN length(coalesce(industry, '')) > 128 THEN 'industry_too_long' END,
      CASE WHEN length(coalesce(shortName, '')) > 128 THEN 'name_too_long' END,
      CASE WHEN length(coalesce(sector, '')) > 64 THEN 'sector_too_long' END,
      CASE WHEN length(symbol) > 16 THEN 'symbol_too_long' END,
      CASE WHEN length(coalesce(quoteType, '')) > 20 THEN 'type_too_long' END], lambda x: x IS NOT NULL)) AS reasons
  FROM asset_profiles) WHERE len(reasons) > 0
"""


# DuckDB statement of every profile snapshot mapped to asset attributes.
NORMALIZED_SNAPSHOTS_SQL = """
SELECT symbol, fetched_at, coalesce(shortName, '') AS name, coalesce(quoteType, '') AS type,
       sector, industry, country, coalesce(currency, '') AS currency, coalesce(exchange, '') AS exchange
FROM asset_profiles
"""


def sql_statements() -> dict[str, str]:
    """DuckDB statements of the asset jobs, over the input tables as views."""
    return {
        "load_assets": CURRENT_ASSETS_SQL,
        "asset_rejects": OVERLONG_SNAPSHOTS_SQL,
        "normalize_assets": NORMALIZED_SNAPSHOTS_SQL,
    }
