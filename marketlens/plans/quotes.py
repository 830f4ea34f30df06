"""The quote topic -> the quotes table, its audits, and the market overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import decode, market, merge, validate
from marketlens.plans.assets import known_symbols, load_assets
from marketlens.plans.daily import current_trend
from marketlens.plans.inputs import table
from marketlens.session import run_folder
from marketlens.sources.messages import publish_records

QUOTE_FIELDS = ["symbol", "timestamp", "open", "high", "low", "close", "volume"]


def decode_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The seven typed quote fields of every message of the quote topic."""
    return decode.decode_quotes(table(spark, folder, "quote_messages"))


def quote_timestamps_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded quote times converted to UTC instants in whole seconds."""
    return decode.quote_timestamps_utc(decode_quotes(spark, folder))


def checked_quotes(spark: SparkSession, folder: str, messages: DataFrame | None = None) -> DataFrame:
    """Every quote message decoded, with ts and its rejection reasons against the assets."""
    source = table(spark, folder, "quote_messages") if messages is None else messages
    return validate.quote_checks(decode.decode_quote_fields(source), known_symbols(spark, folder))


def quote_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages: (partition, offset, reasons)."""
    return (checked_quotes(spark, folder).where(F.size("reasons") > 0)
            .select("partition", "offset", "reasons"))


def quote_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL symbols of the quote stream that are not assets, with message counts."""
    decoded = decode.decode_quote_fields(table(spark, folder, "quote_messages")).where(F.col("symbol").isNotNull())
    orphans = validate.mark_assets(decoded, known_symbols(spark, folder)).where(~F.col("is_asset"))
    return (orphans.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_arrival")))


def quotes_state(spark: SparkSession, folder: str, messages: DataFrame | None = None) -> DataFrame:
    """The quotes table after every accepted message, with each key's last arrival."""
    return merge.upsert_quotes(None, merge.quote_updates(checked_quotes(spark, folder, messages)))


def ingest_quote_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final quotes table: last accepted message per (symbol, ts) by arrival, first ingest
    time kept. Equal to the streaming job's state after draining the topic."""
    return quotes_state(spark, folder).select(*schemas.QUOTES.fieldNames())


def quote_revision_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with at least two accepted messages: how many, how many distinct versions of
    the rounded values (NULL equal to NULL), and the first and last arrival."""
    updates = merge.quote_updates(checked_quotes(spark, folder))
    per_version = (updates.groupBy("symbol", "ts", *merge.QUOTE_VALUES)
                   .agg(F.count(F.lit(1)).alias("n"), F.min("ingested_at").alias("first"),
                        F.max("ingested_at").alias("last")))
    return (per_version.groupBy("symbol", "ts")
            .agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("versions"),
                 F.min("first").alias("first_arrival"), F.max("last").alias("last_arrival"))
            .where(F.col("messages") >= 2))


def quote_batch_counts(spark: SparkSession, folder: str, trigger_seconds: int = 60) -> DataFrame:
    """Rows written per micro-batch when the quote stream triggers every ``trigger_seconds``:
    per batch of broker append time, messages read, accepted, rejected, and the quote rows
    the batch upserts (distinct accepted keys). Empty batches are skipped, as the job does."""
    checked = checked_quotes(spark, folder)
    batch = F.window("timestamp", f"{trigger_seconds} seconds")
    accepted = F.size("reasons") == 0
    key = F.when(accepted, F.struct("symbol", "ts"))
    return (checked.groupBy(batch.alias("batch"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(accepted, 1)).alias("accepted"),
                 F.count(F.when(~accepted, 1)).alias("rejected"),
                 F.count_distinct(key).alias("rows_written"))
            .select(F.col("batch.start").alias("batch_start"), F.col("batch.end").alias("batch_end"),
                    "messages", "accepted", "rejected", "rows_written")
            .orderBy("batch_start"))


def market_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Latest quote of every asset with quotes, from the accepted messages of the topic."""
    latest = market.latest_accepted_quotes(merge.quote_updates(checked_quotes(spark, folder)))
    return market.overview_rows(load_assets(spark, folder), latest)


def market_overview_with_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Market overview rows with each symbol's current daily trend and its date."""
    return market.market_overview_with_trend(market_overview(spark, folder), current_trend(spark, folder))


def publish_latest_quotes(spark: SparkSession, folder: str, location: str | None = None,
                          bootstrap_servers: str | None = None) -> DataFrame:
    """Publish each tracked symbol's last one-minute bar as a JSON quote message, and return the bars.

    The messages go to Kafka with ``bootstrap_servers``, else to ``location`` or a new run folder.
    """
    latest = market.latest_bars(table(spark, folder, "minute_bars"), table(spark, folder, "universe"))
    publish_records(latest, F.lit(schemas.QUOTE_TOPIC), QUOTE_FIELDS,
                    location or run_folder(spark, "published-quotes"), bootstrap_servers)
    return latest


# DuckDB statement of every quote message decoded and checked: envelope, the seven fields,
# ts, and the sorted rejection reasons. ``{assets}`` is the assets statement.
CHECKED_QUOTES_SQL = r"""
WITH assets AS ({assets}),
d AS (
  SELECT topic, "partition", "offset", "timestamp", t, coalesce(json_type(t) = 'OBJECT', false) AS is_object
  FROM (SELECT *, try_cast(decode(value) AS JSON) AS t FROM quote_messages)
),
f AS (
  SELECT topic, "partition", "offset", "timestamp", is_object,
    CASE WHEN is_object AND json_type(t, '$.symbol') = 'VARCHAR' THEN json_extract_string(t, '$.symbol') END AS symbol,
    CASE WHEN is_object AND json_type(t, '$.timestamp') = 'VARCHAR' THEN json_extract_string(t, '$.timestamp') END AS quote_time,
    CASE WHEN is_object AND json_type(t, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(t, '$.open')::DOUBLE END AS open,
    CASE WHEN is_object AND json_type(t, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(t, '$.high')::DOUBLE END AS high,
    CASE WHEN is_object AND json_type(t, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(t, '$.low')::DOUBLE END AS low,
    CASE WHEN is_object AND json_type(t, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(t, '$.close')::DOUBLE END AS close,
    CASE WHEN is_object AND json_type(t, '$.volume') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(t, '$.volume') AS BIGINT) END AS volume,
    coalesce(is_object AND json_type(t, '$.volume') NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) AS volume_bad
  FROM d
),
z AS (
  SELECT *,
    CASE WHEN regexp_full_match(quote_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
      THEN try_strptime(substr(quote_time, 1, 19), '%Y-%m-%dT%H:%M:%S')
           - to_seconds(CASE WHEN regexp_matches(quote_time, '[+-]\d{2}:\d{2}$')
                         THEN (CASE WHEN substr(quote_time, -6, 1) = '-' THEN -1 ELSE 1 END)
                              * (substr(quote_time, -5, 2)::INT * 3600 + substr(quote_time, -2, 2)::INT * 60)
                         ELSE 0 END)
    END AS ts,
    round(open::DECIMAL(38,10), 4) AS open_r, round(high::DECIMAL(38,10), 4) AS high_r,
    round(low::DECIMAL(38,10), 4) AS low_r, round(close::DECIMAL(38,10), 4) AS close_r
  FROM f
)
SELECT z.*, CASE WHEN NOT is_object THEN ['not_json'] ELSE list_sort(list_filter([
    CASE WHEN symbol IS NULL THEN 'missing_symbol' END,
    CASE WHEN length(symbol) > 16 THEN 'symbol_too_long' END,
    CASE WHEN symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM assets) THEN 'unknown_symbol' END,
    CASE WHEN ts IS NULL THEN 'bad_timestamp' END,
    CASE WHEN volume_bad THEN 'bad_volume' END,
    CASE WHEN abs(open_r) >= 1e10 OR abs(high_r) >= 1e10 OR abs(low_r) >= 1e10 OR abs(close_r) >= 1e10
         THEN 'price_out_of_range' END], lambda x: x IS NOT NULL)) END AS reasons
FROM z
"""

# DuckDB statement of the final quotes table from the checked messages ``{checked}``.
QUOTES_TABLE_SQL = """
WITH c AS ({checked}), a AS (SELECT * FROM c WHERE len(reasons) = 0)
SELECT symbol, ts, open_r::DECIMAL(14,4) AS open, high_r::DECIMAL(14,4) AS high, low_r::DECIMAL(14,4) AS low,
       close_r::DECIMAL(14,4) AS close, volume,
       min("timestamp") OVER (PARTITION BY symbol, ts) AS ingested_at
FROM a
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

# DuckDB statement of the market overview from ``{assets}`` and ``{quotes}``.
OVERVIEW_SQL = """
WITH a AS ({assets}), q AS ({quotes})
SELECT a.symbol, a.name, a.type, q.close, q.ts
FROM a JOIN q ON a.symbol = q.symbol
WHERE q.ts = (SELECT max(ts) FROM q q2 WHERE q2.symbol = a.symbol)
"""


def _checked_quotes_sql() -> str:
    from marketlens.plans.assets import CURRENT_ASSETS_SQL
    return CHECKED_QUOTES_SQL.replace("{assets}", CURRENT_ASSETS_SQL)


def _quotes_table_sql() -> str:
    return QUOTES_TABLE_SQL.replace("{checked}", _checked_quotes_sql())


# DuckDB statements over the checked messages ``{checked}`` and the assets ``{assets}``.
DECODED_QUOTES_SQL = 'SELECT "partition", "offset", symbol, quote_time AS timestamp, open, high, low, close, volume FROM ({checked})'
REJECTED_QUOTES_SQL = 'SELECT "partition", "offset", reasons FROM ({checked}) WHERE len(reasons) > 0'
ORPHAN_SYMBOLS_SQL = """
SELECT symbol, count(*) AS messages, min("timestamp") AS first_arrival FROM ({checked})
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM ({assets})) GROUP BY symbol
"""
UTC_QUOTE_TIMES_SQL = 'SELECT "partition", "offset", quote_time AS timestamp, ts FROM ({checked}) WHERE quote_time IS NOT NULL'
REVISED_QUOTE_KEYS_SQL = """
SELECT symbol, ts, count(*) AS messages,
       count(DISTINCT (open_r, high_r, low_r, close_r, volume)) AS versions,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM ({checked}) WHERE len(reasons) = 0 GROUP BY symbol, ts HAVING count(*) >= 2
"""

# DuckDB statement of the overview rows ``{overview}`` with the current trend ``{trends}``.
OVERVIEW_WITH_TREND_SQL = """
SELECT o.symbol, o.name, o.type, o.close, o.ts, t.trend, t.trade_date AS trend_date
FROM ({overview}) o LEFT JOIN ({trends}) t ON o.symbol = t.symbol
"""


def sql_statements() -> dict[str, str]:
    """DuckDB statements of the quote jobs, over the input tables as views."""
    from marketlens.plans.assets import CURRENT_ASSETS_SQL
    from marketlens.plans.daily import sql_statements as daily_statements
    checked = _checked_quotes_sql()
    overview = OVERVIEW_SQL.replace("{assets}", CURRENT_ASSETS_SQL).replace("{quotes}", _quotes_table_sql())
    return {
        "decode_quotes": DECODED_QUOTES_SQL.replace("{checked}", checked),
        "quote_rejects": REJECTED_QUOTES_SQL.replace("{checked}", checked),
        "quote_orphans": ORPHAN_SYMBOLS_SQL.replace("{checked}", checked).replace("{assets}", CURRENT_ASSETS_SQL),
        "ingest_quote_stream": _quotes_table_sql(),
        "quote_timestamps_utc": UTC_QUOTE_TIMES_SQL.replace("{checked}", checked),
        "quote_revision_counts": REVISED_QUOTE_KEYS_SQL.replace("{checked}", checked),
        "market_overview": overview,
        "market_overview_with_trend": OVERVIEW_WITH_TREND_SQL.replace("{overview}", overview).replace(
            "{trends}", daily_statements()["current_trend"]),
    }
