"""Table-writing jobs: quarantine, renames, enrichment runs, and reruns that change nothing."""

from marketlens.plans import assets as asset_plans
from marketlens.plans import daily, jobs
from marketlens.plans import news as news_plans
from marketlens.plans.inputs import table
from marketlens.sources.keyed import KeyedTables
from marketlens.streaming.news import NewsBatchWriter, read_enrichment, read_news
from tests.compare import diff_rows, spark_rows


def test_keyed_tables_rerun_unchanged(spark, sf0001, scratch_dir):
    store = KeyedTables(spark, f"{scratch_dir}/tables")
    jobs.load_assets_job(spark, sf0001, store)
    first = spark_rows(jobs.read_assets(spark, store))
    jobs.load_assets_job(spark, sf0001, store)
    assert not diff_rows(spark_rows(jobs.read_assets(spark, store)), first)
    assert not diff_rows(first, spark_rows(asset_plans.load_assets(spark, sf0001)))

    jobs.backfill_job(spark, sf0001, store)
    bars = spark_rows(jobs.read_daily_bars(spark, store))
    jobs.backfill_job(spark, sf0001, store)
    assert not diff_rows(spark_rows(jobs.read_daily_bars(spark, store)), bars)
    assert not diff_rows(bars, spark_rows(daily.backfill_daily_bars(spark, sf0001)))

    jobs.measures_job(spark, store)
    assert not diff_rows(spark_rows(jobs.read_measures(spark, store)), spark_rows(daily.compute_daily_measures(spark, sf0001)))


def test_drain_runs_match_the_ranked_result(spark, sf0001, scratch_dir):
    store = KeyedTables(spark, f"{scratch_dir}/tables")
    NewsBatchWriter(store)(table(spark, sf0001, "news_messages"), 0)
    replies = table(spark, sf0001, "model_replies")
    aliases = asset_plans.build_aliases(spark, sf0001)
    jobs.drain_enrichment_job(spark, store, replies, aliases, run_size=20, max_runs=1)
    outcome = jobs.drain_enrichment_job(spark, store, replies, aliases, run_size=20)
    expected = spark_rows(news_plans.drain_pending_enrichment(spark, sf0001))
    assert not diff_rows(spark_rows(outcome), expected)
    enriched = read_news(spark, store.root).where("metadata is not null").select("link")
    assert sorted(spark_rows(enriched)) == sorted(spark_rows(news_plans.enrich_news_from_replies(spark, sf0001).select("link")))


def test_many_runs_share_spark_jobs_and_missing_ones_are_made_up_for(spark, sf0001, scratch_dir):
    store = KeyedTables(spark, f"{scratch_dir}/tables")
    NewsBatchWriter(store)(table(spark, sf0001, "news_messages"), 0)
    links = [r.link for r in read_news(spark, store.root).select("link").orderBy("link").collect()]
    replies = table(spark, sf0001, "model_replies").limit(0)
    aliases = spark.createDataFrame([], "symbol string, keyword string")
    jobs.drain_enrichment_job(spark, store, replies, aliases, run_size=1, max_runs=1)
    # As after a failure: run 3 was written, run 2 was not.
    third = store.read("enrichment_queue", jobs.ENRICHMENT).where("run = 3")
    store.write_partition("enrichment", third, "run-00000003")
    written, write = [], store.write_partitions
    store.write_partitions = lambda *args: written.append(args) or write(*args)
    outcome = jobs.drain_enrichment_job(spark, store, replies, aliases, run_size=1)
    assert len(links) > 10 and sorted(tuple(r) for r in outcome.collect()) == [(link, "pending", i + 1) for i, link in enumerate(links)]
    assert len(written) == 1
    assert store.read_partition("enrichment", jobs.ENRICHMENT, "run-00000002").count() == 1


def test_model_enrichment_job_is_update_only_and_not_redone(spark, sf0001, scratch_dir):
    from tests.test_inference import echo_model
    store = KeyedTables(spark, f"{scratch_dir}/tables")
    NewsBatchWriter(store)(table(spark, sf0001, "news_messages"), 0)
    total = read_news(spark, store.root).count()
    aliases = asset_plans.build_aliases(spark, sf0001)
    first = jobs.enrich_with_model_job(spark, store, aliases, echo_model, limit=10)
    assert first == 10
    before = sorted(spark_rows(read_news(spark, store.root).where("metadata is not null").select("link", "enriched_at")))
    second = jobs.enrich_with_model_job(spark, store, aliases, echo_model, limit=10)
    after = read_news(spark, store.root)
    assert second == 10 and after.count() == total
    kept = sorted(spark_rows(after.where("metadata is not null").select("link", "enriched_at")))
    assert set(before) <= set(kept) and len(kept) == 20


def test_rename_job_moves_every_table_and_reruns_safely(spark, sf0001, scratch_dir):
    store = KeyedTables(spark, f"{scratch_dir}/tables")
    jobs.load_assets_job(spark, sf0001, store)
    jobs.backfill_job(spark, sf0001, store)
    jobs.measures_job(spark, store)
    symbols = sorted(r.symbol for r in jobs.read_assets(spark, store).collect())
    bars = {s: n for s, n in ((r.symbol, r["count"]) for r in jobs.read_daily_bars(spark, store).groupBy("symbol").count().collect())}
    moving = next(s for s in symbols if s in bars)
    requests = spark.createDataFrame([(moving, moving + ".N"), (symbols[1], symbols[2]), ("NO-SUCH", "NO-SUCH2")],
                                     "old_symbol string, new_symbol string")
    report = {r.old_symbol: (r.status, r.reason, r.moved) for r in jobs.rename_job(spark, store, requests).collect()}
    assert report[moving] == ("renamed", None, 2 * bars[moving])
    assert report[symbols[1]][:2] == ("refused", "exists") and report["NO-SUCH"][1] == "unknown"
    after = {r.symbol for r in jobs.read_assets(spark, store).collect()}
    assert moving + ".N" in after and moving not in after
    assert jobs.read_daily_bars(spark, store).where(f"symbol = '{moving}'").count() == 0
    again = {r.old_symbol: r.reason for r in jobs.rename_job(spark, store, requests).collect()}
    assert again[moving] == "unknown"
    assert {r.symbol for r in jobs.read_assets(spark, store).collect()} == after


def test_delete_job_keeps_referenced_assets(spark, sf0001, scratch_dir):
    store = KeyedTables(spark, f"{scratch_dir}/tables")
    jobs.load_assets_job(spark, sf0001, store)
    jobs.backfill_job(spark, sf0001, store)
    with_bars = {r.symbol for r in jobs.read_daily_bars(spark, store).select("symbol").distinct().collect()}
    assets = {r.symbol for r in jobs.read_assets(spark, store).collect()}
    blocked = sorted(with_bars)[0]
    free = sorted(assets - with_bars)
    wanted = [blocked, "NO-SUCH"] + free[:1]
    report = {r.symbol: r.status for r in
              jobs.delete_job(spark, store, spark.createDataFrame([(s,) for s in wanted], "symbol string")).collect()}
    assert report[blocked] == "blocked" and report["NO-SUCH"] == "unknown"
    remaining = {r.symbol for r in jobs.read_assets(spark, store).collect()}
    assert blocked in remaining and not (set(free[:1]) & remaining)
    assert all(report[s] == "deleted" for s in free[:1])


def test_rejects_of_earlier_loads_stay(spark, sf0001, scratch_dir):
    import os
    store = KeyedTables(spark, f"{scratch_dir}/tables")
    profiles = table(spark, sf0001, "asset_profiles")
    # Invented for the test: one over-long name in each of two deliveries.
    for day in ("one", "two"):
        os.makedirs(f"{scratch_dir}/{day}")
        profiles.limit(1).selectExpr(f"'{day}' symbol", "fetched_at", "repeat('x', 200) shortName", "* except (symbol, fetched_at, shortName)").write.parquet(
            f"{scratch_dir}/{day}/asset_profiles.parquet")
        jobs.load_assets_job(spark, f"{scratch_dir}/{day}", store)
    jobs.load_assets_job(spark, f"{scratch_dir}/two", store)
    kept = spark.read.parquet(f"{store.root}/asset_rejects").collect()
    assert sorted((r.symbol, r.reasons) for r in kept) == [("one", ["name_too_long"]), ("two", ["name_too_long"])]


def test_enriched_articles_are_never_redone(spark, sf0001, scratch_dir):
    from marketlens.plans import stored
    first = spark_rows(stored.enrich_news_from_replies(spark, sf0001, scratch_dir))
    stored.apply_enrichment(spark, sf0001, scratch_dir)
    assert first and not diff_rows(spark_rows(stored.enrich_news_from_replies(spark, sf0001, scratch_dir)), first)
    assert stored.news_feed(spark, scratch_dir).count() == len(first)


def test_saved_replies_are_not_asked_for_again(spark, sf0001, scratch_dir):
    """The model fails on one portion; the next run asks only for articles without a saved reply."""
    import glob

    import pytest

    store = KeyedTables(spark, f"{scratch_dir}/tables")
    NewsBatchWriter(store)(table(spark, sf0001, "news_messages"), 0)
    aliases = asset_plans.build_aliases(spark, sf0001)
    calls = f"{scratch_dir}/calls"
    with pytest.raises(Exception):
        jobs.enrich_with_model_job(spark, store, aliases, counting_model(calls, fail_after=1), limit=12, portion=4)
    saved = store.read("model_answers", jobs.ANSWERS).count()
    asked = len(glob.glob(f"{calls}-*"))
    assert 0 < saved < 12
    assert jobs.enrich_with_model_job(spark, store, aliases, counting_model(calls), limit=12, portion=4) == 12
    assert len(glob.glob(f"{calls}-*")) - asked == 12 - saved


def counting_model(calls, fail_after=None):
    """A model that leaves a file for every prompt, and fails once a portion has been saved."""
    answers = f"{calls.rsplit('/', 1)[0]}/tables/model_answers"

    def load():
        import glob
        import uuid

        def reply(chats):
            if fail_after and len(glob.glob(f"{answers}/*/_SUCCESS")) >= fail_after:
                raise RuntimeError("stopped")
            for _ in chats:
                open(f"{calls}-{uuid.uuid4().hex}", "w").close()
            return ['{"impact_attendu": "hausse"}'] * len(chats)
        return reply
    return load
