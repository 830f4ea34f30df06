"""Batch jobs that write the keyed tables.

Each job keeps what it refuses, with its reasons, from all of its runs. Running a job again on the same input
changes nothing. Tables hold assets under the symbols they were first loaded with; a small table of renames gives
their present ones, and every reader here applies it.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions.prompts import chat_messages
from marketlens.operators import admin, enrich, measures, merge, news, recovery
from marketlens.operators.ordering import with_position
from marketlens.plans import assets as asset_plans
from marketlens.plans import daily as daily_plans
from marketlens.sources.keyed import KeyedTables
from marketlens.streaming.news import ENRICHMENT, STORED_NEWS, read_enrichment
from marketlens.streaming.quotes import ARRIVAL_TYPE, STORED_QUOTES, quote_day, read_quotes, read_renames

STORED_ASSETS = T.StructType(schemas.ASSETS.fields + [T.StructField("last_fetched_at", T.TimestampType())])
ASSET_VERSIONS = T.StructType(
    [schemas.ASSETS[name] for name in ("symbol", *merge.ASSET_ATTRIBUTES)] +
    [T.StructField(name, T.TimestampType()) for name in ("valid_from", "valid_to", "last_fetched_at")])
STORED_BARS = T.StructType(schemas.DAILY_BARS.fields + [T.StructField("fetched_at", T.TimestampType())])
ANSWERS = T.StructType([schemas.MODEL_REPLIES[name] for name in ("link", "attempt", "generated_at", "reply")])
#: Enrichment runs whose articles lie in one partition of the queue and are worked off by one Spark job.
RUNS_PER_RANGE = 500


def _year(df: DataFrame):
    return F.year("trade_date").cast("string")


def _keep_distinct(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.unionByName(new).distinct()


def load_assets_job(spark: SparkSession, folder: str, store: KeyedTables) -> None:
    """Merge the profile snapshots into the assets table; quarantine over-long snapshots."""
    checked = asset_plans.checked_snapshots(spark, folder)
    rejected = checked.where(F.size("reasons") > 0)
    store.upsert("asset_rejects", rejected, rejected.schema, _keep_distinct)
    accepted = admin.stored_symbols(checked.where(F.size("reasons") == 0).drop("reasons"), read_renames(spark, store.root))
    store.upsert("assets", accepted, STORED_ASSETS, merge.upsert_assets)


def stored_assets(store: KeyedTables) -> DataFrame:
    """The assets under the symbols of the stored tables, for checking what is loaded into them."""
    return store.read("assets", STORED_ASSETS).select(*schemas.ASSETS.fieldNames())


def read_assets(spark: SparkSession, store: KeyedTables) -> DataFrame:
    """The assets table under present symbols, without its replay marker."""
    return admin.current_symbols(stored_assets(store), read_renames(spark, store.root))


def asset_versions_job(spark: SparkSession, folder: str, store: KeyedTables) -> None:
    """Continue the table of asset versions with the accepted profile snapshots that are new."""
    accepted = asset_plans.checked_snapshots(spark, folder).where(F.size("reasons") == 0).drop("reasons")
    store.upsert("asset_versions", admin.stored_symbols(accepted, read_renames(spark, store.root)), ASSET_VERSIONS, merge.upsert_asset_versions)


def read_asset_versions(spark: SparkSession, store: KeyedTables) -> DataFrame:
    """The stored versions under present symbols, without their replay marker."""
    return admin.current_symbols(store.read("asset_versions", ASSET_VERSIONS).drop("last_fetched_at"), read_renames(spark, store.root))


def backfill_job(spark: SparkSession, folder: str, store: KeyedTables) -> None:
    """Upsert tracked vendor daily bars into daily_bars (partitioned by year); quarantine
    rows of unknown symbols or out-of-range prices with their reason."""
    checked = daily_plans.checked_history(spark, folder)
    rejected = checked.where(F.col("reason").isNotNull())
    store.upsert("daily_bar_rejects", rejected, rejected.schema, _keep_distinct, _year)
    updates = admin.stored_symbols(checked.where(F.col("reason").isNull()).drop("reason"), read_renames(spark, store.root))
    store.upsert("daily_bars", updates, STORED_BARS, merge.upsert_daily_bars, _year)


def read_daily_bars(spark: SparkSession, store: KeyedTables) -> DataFrame:
    """The daily_bars table under present symbols, without the fetch time of each row."""
    rows = store.read("daily_bars", STORED_BARS).select(*schemas.DAILY_BARS.fieldNames())
    return admin.current_symbols(rows, read_renames(spark, store.root))


def measures_job(spark: SparkSession, store: KeyedTables) -> None:
    """Recompute the measures of every stored bar and replace the measures table; only
    symbols present in the assets table are kept, so every row refers to an asset."""
    bars = store.read("daily_bars", STORED_BARS).join(stored_assets(store).select("symbol"), "symbol", "left_semi")
    store.replace("measures", measures.compute_measures(bars.select(*schemas.DAILY_BARS.fieldNames())), _year)


def read_measures(spark: SparkSession, store: KeyedTables) -> DataFrame:
    """The stored measures table under present symbols."""
    return admin.current_symbols(store.read("measures", schemas.MEASURES), read_renames(spark, store.root))


def recover_quotes_job(spark: SparkSession, store: KeyedTables, minute_bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Add quotes from the vendor's minute bars where the quotes table has none; returns the added rows.

    Refused bars are kept with their reasons. Only the days of the bars, and the next, are read. A message that still
    arrives for an added quote replaces it, as the added rows count as older than any message.
    """
    checked = recovery.checked_bars(admin.stored_symbols(minute_bars, read_renames(spark, store.root)),
                                    admin.stored_symbols(universe.select("symbol"), read_renames(spark, store.root)), stored_assets(store)).checkpoint()
    refused = checked.where(F.size("reasons") > 0)
    store.upsert("minute_bar_rejects", refused, refused.schema, _keep_distinct, lambda df: F.date_format("fetched_at", "yyyy-MM-dd"))
    bars = recovery.latest_fetch(checked.where(F.size("reasons") == 0))
    dates = bars.select(F.explode(F.array(F.to_date("ts"), F.to_date(F.col("ts") + F.expr("interval 1 minute")))).alias("day")).distinct()
    held = store.read("quotes", STORED_QUOTES, [str(row.day) for row in dates.collect()])
    added = recovery.missed_quotes(held, bars).checkpoint()
    never = F.struct(*[F.lit(None).alias(name) for name in ARRIVAL_TYPE.fieldNames()]).cast(ARRIVAL_TYPE)
    store.upsert("quotes", added.withColumn(merge.ARRIVAL, never), STORED_QUOTES, merge.upsert_quotes, quote_day)
    return admin.current_symbols(added, read_renames(spark, store.root))


def _untried(spark: SparkSession, store: KeyedTables) -> DataFrame:
    """Stored articles that no enrichment run has taken."""
    return store.read("news", STORED_NEWS).join(read_enrichment(spark, store.root).select("link"), "link", "left_anti")


def enrich_pending_job(spark: SparkSession, store: KeyedTables, results: DataFrame, now: datetime | None = None) -> None:
    """Add ``results`` to the stored articles that have no enrichment yet; enriched ones keep theirs."""
    enriched = read_enrichment(spark, store.root).where(F.col("metadata").isNotNull())
    new = (results.join(store.read("news", STORED_NEWS).select("link"), "link", "left_semi").join(enriched.select("link"), "link", "left_anti")
           .withColumns({"enriched_at": F.col("enriched_at") if now is None else F.lit(now).cast("timestamp"), "run": F.lit(None).cast("int")})
           .select(*ENRICHMENT.fieldNames()).checkpoint())
    if not new.isEmpty():
        store.write_partition("enrichment", new, uuid.uuid4().hex)


def _run_name(df: DataFrame):
    """Partition of an enriched article: the run that took it."""
    return F.format_string("run-%08d", F.col("run"))


def _last_run(rows: DataFrame) -> int:
    return rows.agg(F.max("run")).first()[0] or 0


def queue_pending_job(spark: SparkSession, store: KeyedTables, replies: DataFrame, aliases: DataFrame, run_size: int, after: int) -> None:
    """Put the untried articles into the queue in link order, ``run_size`` a run, with what their replies say."""
    ranked = with_position(_untried(spark, store).select("link"), [F.col("link")])
    results = enrich.enrichment_results(enrich.parse_replies(replies), aliases)
    queue = ranked.join(results, "link", "left").withColumn("run", (F.lit(after) + F.ceil(F.col("position") / run_size)).cast("int"))
    store.replace("enrichment_queue", queue.select(*ENRICHMENT.fieldNames()), lambda df: F.floor(df["run"] / RUNS_PER_RANGE).cast("string"))


def _open_runs(spark: SparkSession, store: KeyedTables) -> tuple[int, int] | None:
    """The first queued run that is not in the enrichment table, and the last one queued."""
    queued = store.read("enrichment_queue", ENRICHMENT).select("run").distinct()
    done = read_enrichment(spark, store.root).select("run").distinct()
    first = queued.join(done, "run", "left_anti").agg(F.min("run")).first()[0]
    return None if first is None else (first, _last_run(queued))


def drain_enrichment_job(spark: SparkSession, store: KeyedTables, replies: DataFrame, aliases: DataFrame,
                         run_size: int = 20, max_runs: int | None = None) -> DataFrame:
    """Enrich untried articles ``run_size`` at a time, in link order; every run is written as a partition of its own.

    The order is worked out once for all that wait, and kept in a queue. Since it settles which articles a run takes,
    the executors work off ``RUNS_PER_RANGE`` runs side by side. After a failure, the next call goes on with the first
    run that is missing; a run written again holds the same rows. Returns (link, status, run) for every article taken.
    """
    runs = _open_runs(spark, store)
    if runs is None:
        queue_pending_job(spark, store, replies, aliases, run_size, _last_run(read_enrichment(spark, store.root)))
        runs = _open_runs(spark, store)
    if runs is not None:
        first, last = runs
        last = min(last, first + max_runs - 1) if max_runs else last
        for number in range(first // RUNS_PER_RANGE, last // RUNS_PER_RANGE + 1):
            batch = store.read_partition("enrichment_queue", ENRICHMENT, str(number)).where(F.col("run").between(first, last))
            store.write_partitions("enrichment", batch, _run_name)
    status = F.when(F.col("metadata").isNull(), F.lit("pending")).otherwise(F.lit("enriched"))
    return read_enrichment(spark, store.root).where(F.col("run").isNotNull()).select("link", status.alias("status"), "run")


def enrich_with_model_job(spark: SparkSession, store: KeyedTables, aliases: DataFrame, model_factory, limit: int | None = 20,
                          now: datetime | None = None, portion: int = 10_000) -> int:
    """Label up to ``limit`` untried articles of the stored news table with a model; returns how many were enriched.

    Replies are saved every ``portion`` articles. After a stop, the model runs only for articles without a saved reply.
    Articles whose reply is unusable are recorded without enrichment, so that later runs go on to others.
    """
    stamp = now or datetime.now(timezone.utc)
    pending = news.pending_news(_untried(spark, store), limit).checkpoint()
    prompts = pending.select("link", chat_messages(F.col("title"), F.col("summary")).alias("messages"))
    portions = -(-pending.count() // portion)
    for number in range(portions):
        open_ = (prompts.where(F.pmod(F.xxhash64("link"), F.lit(portions)) == number)
                 .join(store.read("model_answers", ANSWERS).select("link"), "link", "left_anti"))
        replies = enrich.generate_replies(open_, model_factory).select(
            "link", F.lit(1).alias("attempt"), F.lit(stamp).alias("generated_at"), "reply")
        store.write_partition("model_answers", replies, uuid.uuid4().hex)
    answers = store.read("model_answers", ANSWERS).join(pending.select("link"), "link", "left_semi")
    results = enrich.enrichment_results(enrich.parse_replies(answers), aliases)
    taken = (pending.select("link").join(results, "link", "left").withColumn("run", F.lit(None).cast("int"))
             .select(*ENRICHMENT.fieldNames()).checkpoint())
    if portions:
        store.write_partition("enrichment", taken, uuid.uuid4().hex)
    return taken.where(F.col("metadata").isNotNull()).count()


def rename_job(spark: SparkSession, store: KeyedTables, requests: DataFrame) -> DataFrame:
    """Apply (old_symbol, new_symbol) requests to the assets, quotes, daily bars and measures; returns the report.

    The table of renames is written once, so all tables change together, at no cost for their size. Later loads may
    bring an asset under its old or its new symbol. Refused requests change nothing.
    """
    facts = {"quotes": read_quotes(spark, store.root), "daily_bars": read_daily_bars(spark, store), "measures": read_measures(spark, store)}
    report = admin.rename_symbols(read_assets(spark, store), facts, requests)[0].checkpoint()
    store.replace("renames", admin.extended_renames(read_renames(spark, store.root), report))
    return report


def delete_job(spark: SparkSession, store: KeyedTables, symbols: DataFrame) -> DataFrame:
    """Delete the requested assets from the stored assets table unless quotes, daily bars or
    measures still reference them; returns the report (unknown, blocked or deleted)."""
    facts = [read_daily_bars(spark, store), read_measures(spark, store), read_quotes(spark, store.root)]
    report = admin.delete_assets(read_assets(spark, store), symbols, facts)[0].checkpoint()
    deleted = admin.stored_symbols(report.where(F.col("status") == "deleted").select("symbol"), read_renames(spark, store.root))
    store.replace("assets", store.read("assets", STORED_ASSETS).join(deleted, "symbol", "left_anti"))
    return report
