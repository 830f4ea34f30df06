"""Streaming jobs: restart, re-cut batches, replays and a failed commit give the batch state."""

import pyarrow.parquet as pq

from marketlens.plans import assets as asset_plans
from marketlens.plans import jobs
from marketlens.plans import news as news_plans
from marketlens.plans import quotes as quote_plans
from marketlens.sources import messages as messages_source
from marketlens.sources.keyed import KeyedTables
from marketlens.streaming import news as news_stream
from marketlens.streaming import quotes as quote_stream
from tests.compare import diff_rows, spark_rows


def _split(source: str, target_dir: str, parts: int) -> list[str]:
    """Write the messages as ``parts`` files in arrival order, like successive topic dumps."""
    table = pq.read_table(source).sort_by([("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{target_dir}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_quote_stream_resumes_and_matches_batch(spark, sf0001, scratch_dir):
    import os
    import shutil
    staged = f"{scratch_dir}/staged"
    source = f"{scratch_dir}/topic"
    os.makedirs(staged)
    os.makedirs(source)
    files = _split(f"{sf0001}/quote_messages.parquet", staged, 4)
    assets = asset_plans.load_assets(spark, sf0001).cache()
    tables, checkpoint = f"{scratch_dir}/tables", f"{scratch_dir}/checkpoint"

    for path in files[:2]:
        shutil.copy(path, source)
    query = quote_stream.start_quote_ingestion(spark, source, tables, checkpoint, assets, max_per_trigger=1)
    query.awaitTermination()
    assert quote_stream.read_batch_log(spark, tables).count() == 2

    for path in files[2:]:
        shutil.copy(path, source)
    # A replayed dump: the same messages again later; it must change nothing.
    shutil.copy(files[0], f"{source}/replay.parquet")
    query = quote_stream.start_quote_ingestion(spark, source, tables, checkpoint, assets, max_per_trigger=1)
    query.awaitTermination()

    expected = spark_rows(quote_plans.ingest_quote_stream(spark, sf0001))
    assert not diff_rows(spark_rows(quote_stream.read_quotes(spark, tables)), expected)
    log = quote_stream.read_batch_log(spark, tables).orderBy("batch_id").collect()
    assert [r.batch_id for r in log] == [0, 1, 2, 3, 4]
    assert sum(r.messages for r in log) == pq.read_metadata(f"{sf0001}/quote_messages.parquet").num_rows + \
        pq.read_metadata(files[0]).num_rows


def test_failed_commit_is_repeated_safely(spark, sf0001, scratch_dir):
    """A batch re-run after its commit (the stream died before checkpointing), or the same
    messages under a new batch id, leave the table unchanged."""
    messages = spark.read.parquet(f"{sf0001}/quote_messages.parquet")
    assets = asset_plans.load_assets(spark, sf0001).cache()
    store = KeyedTables(spark, f"{scratch_dir}/tables")
    writer = quote_stream.QuoteBatchWriter(store, assets)
    writer(messages, 0)
    first = spark_rows(quote_stream.read_quotes(spark, store.root))
    writer(messages, 0)
    assert not diff_rows(spark_rows(quote_stream.read_quotes(spark, store.root)), first)
    assert quote_stream.read_batch_log(spark, store.root).count() == 1
    writer(messages, 1)
    assert not diff_rows(spark_rows(quote_stream.read_quotes(spark, store.root)), first)
    writer(messages.limit(0), 2)
    assert quote_stream.read_batch_log(spark, store.root).count() == 2


def test_news_stream_keeps_enrichment(spark, sf0001, scratch_dir):
    messages = spark.read.parquet(f"{sf0001}/news_messages.parquet")
    store = KeyedTables(spark, f"{scratch_dir}/tables")
    writer = news_stream.NewsBatchWriter(store)
    writer(messages, 0)
    jobs.enrich_pending_job(spark, store, news_plans.enrichment_results(spark, sf0001))
    before = spark_rows(news_stream.read_news(spark, store.root))
    writer(messages, 1)
    after = news_stream.read_news(spark, store.root)
    assert not diff_rows(spark_rows(after), before)
    assert not diff_rows(spark_rows(after.where("metadata is not null").select("link", "metadata", "symbols")),
                         spark_rows(news_plans.enriched_news(spark, sf0001).where("metadata is not null").select("link", "metadata", "symbols")))


def test_live_overview_resumes_after_a_stop(spark, sf0001, scratch_dir):
    import os
    import shutil
    staged, source = f"{scratch_dir}/staged", f"{scratch_dir}/topic"
    os.makedirs(staged)
    os.makedirs(source)
    files = _split(f"{sf0001}/quote_messages.parquet", staged, 3)
    assets = asset_plans.load_assets(spark, sf0001).cache()
    tables, checkpoint = f"{scratch_dir}/tables", f"{scratch_dir}/checkpoint"
    shutil.copy(files[0], source)
    quote_stream.start_live_overview(spark, source, tables, checkpoint, assets).awaitTermination()
    for path in files[1:]:
        shutil.copy(path, source)
    quote_stream.start_live_overview(spark, source, tables, checkpoint, assets,
                                     max_per_trigger=1).awaitTermination()
    expected = spark_rows(quote_plans.market_overview(spark, sf0001))
    assert not diff_rows(spark_rows(quote_stream.read_overview(spark, tables, assets)), expected)


def test_a_second_stream_adds_its_messages(spark, sf0001, scratch_dir):
    """Batch numbers start anew with another checkpoint; its messages and rejects are kept all the same."""
    messages = spark.read.parquet(f"{sf0001}/news_messages.parquet")
    store = KeyedTables(spark, f"{scratch_dir}/tables")
    for topic in ("news.finance", "news.world"):
        news_stream.NewsBatchWriter(store, stream=topic)(messages.where(messages.topic == topic), 0)
    both = KeyedTables(spark, f"{scratch_dir}/both")
    news_stream.NewsBatchWriter(both)(messages, 0)
    assert not diff_rows(spark_rows(news_stream.read_news(spark, store.root)), spark_rows(news_stream.read_news(spark, both.root)))
    rejects = [spark.read.parquet(f"{s.root}/news_rejects").count() for s in (store, both)]
    assert rejects[0] == rejects[1] > 0


def test_quotes_of_assets_added_between_batches(spark, sf0001, scratch_dir):
    messages = spark.read.parquet(f"{sf0001}/quote_messages.parquet")
    assets = asset_plans.load_assets(spark, sf0001).cache()
    known = [assets.where("symbol != 'XQC-USD'")]
    store = KeyedTables(spark, f"{scratch_dir}/tables")
    writer = quote_stream.QuoteBatchWriter(store, lambda: known[-1])
    writer(messages, 0)
    assert quote_stream.read_quotes(spark, store.root).where("symbol = 'XQC-USD'").isEmpty()
    known.append(assets)
    writer(messages, 1)
    assert not quote_stream.read_quotes(spark, store.root).where("symbol = 'XQC-USD'").isEmpty()


def _copy(source, target, start, end):
    rows = pq.read_table(source).sort_by([("topic", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    pq.write_table(rows.slice(start, end), target)


def test_a_topic_file_replaced_by_a_longer_one_loses_nothing(spark, sf0001, scratch_dir):
    import os
    os.makedirs(f"{scratch_dir}/in")
    assets = asset_plans.load_assets(spark, sf0001).cache()
    quotes, news = f"{scratch_dir}/in/quote_messages.parquet", f"{scratch_dir}/in/news_messages.parquet"
    for end in (300, None):
        _copy(f"{sf0001}/quote_messages.parquet", quotes, 0, end)
        _copy(f"{sf0001}/news_messages.parquet", news, 0, end)
        quote_stream.take_in_quotes(spark, quotes, f"{scratch_dir}/t", f"{scratch_dir}/q", assets)
        news_stream.take_in_news(spark, news, f"{scratch_dir}/t", f"{scratch_dir}/n")
    assert not diff_rows(spark_rows(quote_stream.read_quotes(spark, f"{scratch_dir}/t")), spark_rows(quote_plans.ingest_quote_stream(spark, sf0001)))
    assert not diff_rows(spark_rows(news_stream.read_news(spark, f"{scratch_dir}/t").select("link", "title", "ingested_at")),
                         spark_rows(news_plans.ingest_news_stream(spark, sf0001).select("link", "title", "ingested_at")))


def test_a_kafka_backlog_comes_in_several_batches():
    options = messages_source.kafka_options("broker:9092", ["a", "b"], max_per_trigger=1000)
    assert (options["maxOffsetsPerTrigger"], options["startingOffsets"], options["subscribe"]) == ("1000", "earliest", "a,b")
    assert int(messages_source.kafka_options("broker:9092", ["a"])["maxOffsetsPerTrigger"]) == messages_source.KAFKA_BATCH
    assert "maxOffsetsPerTrigger" not in messages_source.kafka_options("broker:9092", ["a"], stream=False)


def test_quarantined_quotes_are_taken_in_once_their_asset_is_known(spark, sf0001, scratch_dir):
    messages = spark.read.parquet(f"{sf0001}/quote_messages.parquet")
    assets = asset_plans.load_assets(spark, sf0001).cache()
    late = assets.where("symbol like '%-USD'")
    store = KeyedTables(spark, f"{scratch_dir}/t")
    quote_stream.QuoteBatchWriter(store, assets.join(late, "symbol", "left_anti"))(messages, 0)
    report = {r.symbol: r for r in quote_stream.retry_quarantined_quotes(spark, store.root, assets).collect()}
    expected = quote_plans.ingest_quote_stream(spark, sf0001)
    assert not diff_rows(spark_rows(quote_stream.read_quotes(spark, store.root)), spark_rows(expected))

    accepted = [r for r in quote_plans.checked_quotes(spark, sf0001).collect() if not r.reasons and r.symbol.endswith("-USD")]
    keys = {s: {r.ts for r in accepted if r.symbol == s} for s in {r.symbol for r in accepted}}
    assert report and {s: (r.messages, r.quotes, r.first_arrival) for s, r in report.items()} == {
        s: (sum(r.symbol == s for r in accepted), len(keys[s]), min(r.timestamp for r in accepted if r.symbol == s)) for s in keys}
    held = store.read("quote_rejects", quote_stream.QUARANTINE)
    assert not diff_rows(spark_rows(held.select("partition", "offset", "reasons")), spark_rows(quote_plans.quote_rejects(spark, sf0001)))
    assert quote_stream.retry_quarantined_quotes(spark, store.root, assets).count() == 0


def test_quotes_of_a_busy_symbol_do_not_meet_in_one_task(spark, sf0001, scratch_dir):
    from marketlens.sources.keyed import KeyedTables
    from marketlens.streaming.quotes import QuoteBatchWriter
    tables = KeyedTables(spark, scratch_dir)
    writer = QuoteBatchWriter(tables, spark.createDataFrame([("ORVK",)], "symbol string"))
    messages = spark.read.parquet(f"{sf0001}/quote_messages.parquet")
    plan = writer.check(messages)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning(symbol" not in plan
    writer(messages, 0)
    kept = tables.read("quote_rejects", messages.schema).select("partition", "offset", "value")
    assert kept.count() and kept.exceptAll(messages.select("partition", "offset", "value")).isEmpty()
