"""Keyed upserts expressed as one aggregation per key.

Every merge unions the stored rows with the incoming ones and keeps, per key, the row that
is last in an explicit order (arrival or fetch time) that the stored rows carry along. The
result therefore depends neither on how the input was cut into batches nor on replays, and
the aggregation combines partially on each side of the shuffle, so a hot symbol's rows are
reduced before they meet in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.decode import QUOTE_PRICES, to_price

QUOTE_VALUES = (*QUOTE_PRICES, "volume")
BAR_VALUES = (*QUOTE_PRICES, "volume")
NEWS_FIELDS = ("source", "title", "summary", "published", "category", "ingested_at")
ASSET_ATTRIBUTES = ("name", "type", "sector", "industry", "country", "currency", "exchange")
ENRICHMENT_COLUMNS = ("metadata", "metadata_json", "symbols", "enriched_at")

# Arrival order of broker messages: append time, then partition, then offset.
ARRIVAL = "_arrival"


def arrival(timestamp: str = "timestamp") -> Column:
    """The arrival order of a broker message: append time, partition, offset, topic."""
    return F.struct(F.col(timestamp).alias("timestamp"), F.col("partition"), F.col("offset"), F.col("topic"))


# ---------------------------------------------------------------- quotes

def quote_updates(checked: DataFrame) -> DataFrame:
    """Accepted quote messages as upsert rows: key, decimal prices, volume, arrival."""
    return (checked.where(F.size("reasons") == 0)
            .select("symbol", "ts", *[to_price(F.col(p)).alias(p) for p in QUOTE_PRICES], "volume",
                    F.col("timestamp").alias("ingested_at"), arrival().alias(ARRIVAL)))


def upsert_quotes(target: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Quotes keyed by (symbol, ts): the last accepted message by arrival replaces all of
    OHLCV, NULLs included; ingested_at keeps the first arrival's time."""
    rows = updates if target is None else target.unionByName(updates)
    return (rows.groupBy("symbol", "ts")
            .agg(F.max_by(F.struct(*QUOTE_VALUES), F.col(ARRIVAL)).alias("_v"),
                 F.min("ingested_at").alias("ingested_at"), F.max(ARRIVAL).alias(ARRIVAL))
            .select("symbol", "ts", *[F.col("_v")[v].alias(v) for v in QUOTE_VALUES], "ingested_at", ARRIVAL))


# ---------------------------------------------------------------- daily bars

def upsert_daily_bars(target: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Daily bars keyed by (symbol, trade_date): the row of the latest fetch replaces all
    five values, NULLs included. Keys absent from the update stay.

    Differing rows of one key within one fetch are decided by their values (non-NULL and
    greater first), so a rerun always picks the same row.
    """
    rows = updates if target is None else target.unionByName(updates)
    order = F.struct("fetched_at", *BAR_VALUES)
    return (rows.groupBy("symbol", "trade_date")
            .agg(F.max_by(F.struct(*BAR_VALUES), order).alias("_v"), F.max("fetched_at").alias("fetched_at"))
            .select("symbol", "trade_date", *[F.col("_v")[v].alias(v) for v in BAR_VALUES], "fetched_at"))


# ---------------------------------------------------------------- assets

def upsert_assets(target: DataFrame | None, snapshots: DataFrame) -> DataFrame:
    """Assets keyed by symbol from accepted profile snapshots replayed in fetch order.

    The latest snapshot's attributes win; updated_at is the fetch time of the earliest
    snapshot after which the attributes never changed (NULL equal to NULL), so reloading an
    identical profile does not move it. The table keeps ``last_fetched_at`` so that replayed
    or older snapshots change nothing.
    """
    # Exact duplicate snapshots need no removal: they change none of the aggregates below.
    fresh = snapshots.select("symbol", "fetched_at", *ASSET_ATTRIBUTES)
    if target is None:
        sequence = fresh.withColumn("since", F.col("fetched_at"))
    else:
        seen = target.select("symbol", "last_fetched_at")
        fresh = (fresh.join(seen, "symbol", "left")
                 .where(F.col("last_fetched_at").isNull() | (F.col("fetched_at") > F.col("last_fetched_at")))
                 .drop("last_fetched_at"))
        stored = target.select("symbol", F.col("last_fetched_at").alias("fetched_at"), *ASSET_ATTRIBUTES,
                               F.col("updated_at").alias("since"))
        sequence = stored.unionByName(fresh.withColumn("since", F.col("fetched_at")))
    # Snapshots are ordered by fetch time, then by their values, so that differing snapshots
    # fetched at the same time are decided the same way on every run.
    rows = sequence.select("symbol", "fetched_at", "since", F.struct(*ASSET_ATTRIBUTES).alias("_a"),
                           F.struct("fetched_at", *ASSET_ATTRIBUTES).alias("_o"))
    # A symbol's long history is first reduced to its distinct attributes, each with its last snapshot. The greatest of
    # these is the current state, and the next one the last snapshot that differs from it. One join then finds the
    # earliest snapshot in between; every further join would sort, and so hold memory, in the same task.
    states = rows.groupBy("symbol", "_a").agg(F.max("_o").alias("_last"))
    newest = Window.partitionBy("symbol").orderBy(F.desc("_last"))
    final = (states.select("symbol", F.col("_a").alias("_final"), F.lead("_last").over(newest).alias("_last_diff"),
                           F.row_number().over(newest).alias("_n")).where(F.col("_n") == 1).drop("_n"))
    final_run = rows.join(final, "symbol").where(
        F.col("_a").eqNullSafe(F.col("_final")) & (F.col("_last_diff").isNull() | (F.col("_o") > F.col("_last_diff"))))
    return (final_run.groupBy("symbol")
            .agg(F.max("_a").alias("_final"), F.min_by("since", "_o").alias("updated_at"), F.max("fetched_at").alias("last_fetched_at"))
            .select("symbol", *[F.col("_final")[a].alias(a) for a in ASSET_ATTRIBUTES], "updated_at", "last_fetched_at"))


def _run_starts(rows: DataFrame, *within: str) -> DataFrame:
    """Snapshots whose attributes differ from the one before them, and the first, of each group."""
    before = F.lag("_a").over(Window.partitionBy(*within).orderBy("valid_from"))
    return rows.withColumn("_before", before).where(~F.col("_a").eqNullSafe(F.col("_before"))).drop("_before")


def upsert_asset_versions(target: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every version of each asset's attributes, with the period [valid_from, valid_to) in which it held.

    A snapshot starts a version if an attribute differs from the snapshot before it (NULL equal to NULL); the current
    version has no valid_to. ``last_fetched_at`` is the symbol's latest snapshot: replayed and older ones change
    nothing. Of differing snapshots with equal fetch times, the one with the greater values counts.
    """
    attributes = F.struct(*ASSET_ATTRIBUTES).alias("_a")
    seen = target.groupBy("symbol").agg(F.max("last_fetched_at").alias("_seen"))
    fresh = (snapshots.select("symbol", F.col("fetched_at").alias("valid_from"), attributes).groupBy("symbol", "valid_from").agg(F.max("_a").alias("_a"))
             .join(seen, "symbol", "left").where(F.col("_seen").isNull() | (F.col("valid_from") > F.col("_seen"))).drop("_seen"))
    latest = (target.select("symbol", "last_fetched_at").unionByName(fresh.select("symbol", F.col("valid_from").alias("last_fetched_at")))
              .groupBy("symbol").agg(F.max("last_fetched_at").alias("last_fetched_at")))
    # A long history is first reduced month by month, so that one task per symbol sees little more than its versions.
    reduced = _run_starts(fresh.withColumn("_month", F.trunc("valid_from", "month")), "symbol", "_month").drop("_month")
    versions = _run_starts(target.select("symbol", "valid_from", attributes).unionByName(reduced), "symbol")
    until = F.lead("valid_from").over(Window.partitionBy("symbol").orderBy("valid_from"))
    return versions.withColumn("valid_to", until).join(latest, "symbol").select("symbol", "_a.*", "valid_from", "valid_to", "last_fetched_at")


# ---------------------------------------------------------------- news

def news_updates(decoded: DataFrame) -> DataFrame:
    """Accepted article messages (a JSON object with a string link) as upsert rows."""
    return (decoded.where(F.col("link_is_text"))
            .select("link", *NEWS_FIELDS, F.struct(F.col("ingested_at").alias("timestamp"), "partition", "offset",
                                                   "topic").alias(ARRIVAL)))


def fold_news(rows: DataFrame) -> DataFrame:
    """One row per link from stored rows and updates: ingested fields from the last arrival,
    enrichment columns (when present) from the row that carries them."""
    keep = tuple(c for c in ENRICHMENT_COLUMNS if c in rows.columns)
    return (rows.groupBy("link")
            .agg(F.max_by(F.struct(*NEWS_FIELDS), F.col(ARRIVAL)).alias("_v"), F.max(ARRIVAL).alias(ARRIVAL),
                 *[F.any_value(c, True).alias(c) for c in keep])
            .select("link", *[F.col("_v")[f].alias(f) for f in NEWS_FIELDS], *keep, ARRIVAL))


def upsert_news(target: DataFrame | None, updates: DataFrame) -> DataFrame:
    """News keyed by link: ingested fields and category come from the last accepted message
    by arrival; enrichment columns of stored rows are kept untouched."""
    rows = updates if target is None else target.unionByName(updates, allowMissingColumns=True)
    return fold_news(rows)


def apply_enrichment(news: DataFrame, results: DataFrame, now: datetime | Column | None = None) -> DataFrame:
    """Patch enrichment results onto existing news rows only; never insert.

    ``results`` has one row per link with metadata, metadata_json and symbols, and
    enriched_at unless ``now`` is given. Matching rows get all of them together; other rows
    keep theirs. Results for links without a news row add nothing.
    """
    stamp = results["enriched_at"] if now is None else (now if isinstance(now, Column) else F.lit(now))
    patch = results.select("link", F.lit(True).alias("_hit"),
                           *[results[c].alias("_new_" + c) for c in ("metadata", "metadata_json", "symbols")],
                           stamp.cast("timestamp").alias("_new_enriched_at"))
    joined = news.join(patch, "link", "left")
    out = joined
    for c in ENRICHMENT_COLUMNS:
        old = F.col(c) if c in news.columns else F.lit(None).cast(patch.schema["_new_" + c].dataType)
        out = out.withColumn(c, F.when(F.col("_hit"), F.col("_new_" + c)).otherwise(old))
    return out.drop("_hit", *["_new_" + c for c in ENRICHMENT_COLUMNS])
