"""Run one named job over a folder of input tables and write its result as Parquet.

    python -m marketlens <job> <input-folder> <output-folder>
    python -m marketlens <job> <input-folder> <output-folder> --store <tables-folder>
    python -m marketlens rename_symbols <input-folder> <output-folder> --store <tables-folder> --requests <table>
    python -m marketlens --list
"""

from __future__ import annotations

import argparse
import sys

from marketlens.plans import assets, daily, feeds, monitoring, news, quotes, research, stored
from marketlens.streaming import alerts, candles
from marketlens.streaming import measures as live_measures
from marketlens.streaming import news as news_stream
from marketlens.streaming import quotes as quote_stream

JOBS = {
    "normalize_assets": assets.normalize_assets, "asset_rejects": assets.asset_rejects,
    "load_assets": stored.load_assets, "list_assets": assets.list_assets, "build_aliases": assets.build_aliases,
    "scan_market_history": daily.scan_market_history, "scan_minute_history": daily.scan_minute_history,
    "normalize_daily_bars": daily.normalize_daily_bars,
    "backfill_daily_bars": stored.backfill_daily_bars, "daily_bar_counts": daily.daily_bar_counts,
    "compute_daily_measures": stored.compute_daily_measures, "log_returns": daily.log_returns,
    "rolling_volatility": daily.rolling_volatility, "moving_averages": daily.moving_averages,
    "average_volume": daily.average_volume, "trend_labels": daily.trend_labels,
    "current_trend": daily.current_trend, "asset_snapshot": daily.asset_snapshot,
    "price_history": daily.price_history, "measure_history": daily.measure_history,
    "asset_detail": daily.asset_detail,
    "decode_quotes": quotes.decode_quotes, "quote_timestamps_utc": quotes.quote_timestamps_utc,
    "quote_rejects": quotes.quote_rejects, "quote_orphans": quotes.quote_orphans,
    "ingest_quote_stream": quote_stream.ingest_quote_stream, "live_market_overview": quote_stream.live_market_overview,
    "quote_revision_counts": quotes.quote_revision_counts, "quote_batch_counts": quotes.quote_batch_counts,
    "market_overview": quotes.market_overview, "market_overview_with_trend": quotes.market_overview_with_trend,
    "publish_latest_quotes": quotes.publish_latest_quotes,
    "decode_news": news.decode_news, "ingest_news_stream": news_stream.ingest_news_stream,
    "news_ingest_counts": news.news_ingest_counts, "extract_json": news.extract_json,
    "normalize_impact": news.normalize_impact, "coerce_entities": news.coerce_entities,
    "parse_model_replies": news.parse_model_replies, "link_symbols": news.link_symbols,
    "enrich_news_from_replies": stored.enrich_news_from_replies, "apply_enrichment": stored.apply_enrichment,
    "enrichment_failures": news.enrichment_failures, "pending_news": news.pending_news,
    "build_prompts": news.build_prompts, "generate_model_replies": news.generate_model_replies,
    "enrich_news_with_model": news.enrich_news_with_model,
    "drain_pending_enrichment": stored.drain_pending_enrichment, "news_feed": news.news_feed,
    "filter_news": news.filter_news, "filtered_news_count": news.filtered_news_count,
    "news_facets": news.news_facets, "symbol_news_impact_counts": news.symbol_news_impact_counts,
    "parse_feeds": feeds.parse_feeds, "cap_per_feed": feeds.cap_per_feed, "route_articles": feeds.route_articles,
    "publish_feed_articles": feeds.publish_feed_articles, "feed_entry_counts": feeds.feed_entry_counts,
    "quote_rejects_summary": monitoring.quote_rejects_summary, "stale_quotes": monitoring.stale_quotes,
    "daily_bar_gaps": monitoring.daily_bar_gaps, "news_per_source": monitoring.news_per_source,
    "exchange_calendars": monitoring.exchange_calendars, "daily_bar_rejects": daily.daily_bar_rejects,
    "hourly_candles": candles.ingest_hourly_candles, "price_move_alerts": alerts.price_move_alerts, "asset_class_risk": research.asset_class_risk,
    "backtest_trend_signal": research.backtest_trend_signal, "news_price_reactions": research.news_price_reactions,
    "compare_label_models": research.compare_label_models, "rebuild_market_store": stored.rebuild_market_store,
    "retry_quarantined_quotes": stored.retry_quarantined_quotes, "recover_missed_quotes": stored.recover_missed_quotes,
    "asset_versions": stored.asset_versions, "asset_peers": research.asset_peers,
    "review_entity_links": research.review_entity_links, "live_measures": live_measures.live_measures,
}
#: Jobs that carry out the requests of a Parquet table: (old_symbol, new_symbol), or (symbol).
WITH_REQUESTS = {"rename_symbols": stored.rename_symbols, "delete_assets": stored.delete_assets}


def main(argv: list[str] | None = None) -> int:
    """Run the named job and write its result; ``--list`` prints the job names."""
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS | WITH_REQUESTS))
    parser.add_argument("inputs", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--store", help="lasting folder of the tables that the job keeps; continued by later runs")
    parser.add_argument("--requests", help="Parquet table of the requests that rename_symbols and delete_assets carry out")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS | WITH_REQUESTS)))
        return 0
    if not (args.inputs and args.output):
        parser.error("job, inputs and output are required")
    job = (JOBS | WITH_REQUESTS)[args.job]
    keeps = job.__module__ == stored.__name__
    if args.store and not keeps:
        parser.error(f"{args.job} keeps no tables")
    if (args.job in WITH_REQUESTS) != bool(args.requests):
        parser.error(f"--requests goes with {' and '.join(sorted(WITH_REQUESTS))}")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"marketlens-{args.job}").getOrCreate()
    requests = [spark.read.parquet(args.requests)] if args.requests else []
    job(spark, args.inputs, *requests, *[args.store] * keeps).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
