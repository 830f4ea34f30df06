"""News topics -> the news table; model replies -> enrichment; the news views."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.prompts import chat_messages
from marketlens.operators import decode, enrich, linking, merge, news
from marketlens.operators.ordering import with_position
from marketlens.plans.assets import build_aliases
from marketlens.plans.inputs import table

NEWS_TOPICS = tuple(schemas.NEWS_CATEGORIES)
ENRICHED_AT = datetime(2026, 6, 30, tzinfo=timezone.utc)
RUN_SIZE = 20
DEFAULT_EVENT_TYPES = ["economique", "reglementaire"]
DEFAULT_IMPACTS: list[str] = []


def news_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The messages of both news topics."""
    return table(spark, folder, "news_messages").where(F.col("topic").isin(*NEWS_TOPICS))


def decode_news(spark: SparkSession, folder: str) -> DataFrame:
    """Articles of both news topics that are JSON objects, with category and ingestion time."""
    return decode.decode_news(news_messages(spark, folder)).drop("link_is_text")


def news_state(spark: SparkSession, folder: str, messages: DataFrame | None = None) -> DataFrame:
    """The news table keyed by link after every accepted message, with each key's arrival."""
    source = news_messages(spark, folder) if messages is None else messages
    return merge.upsert_news(None, merge.news_updates(decode.decode_news(source)))


def ingest_news_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final news table: per link, all fields from its last accepted message by arrival."""
    return news_state(spark, folder).select(*schemas.NEWS.fieldNames())


def news_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: messages, accepted, rejected, and links whose last accepted message is on it."""
    flags = decode.news_fields(news_messages(spark, folder))
    per_topic = (flags.groupBy("topic")
                 .agg(F.count(F.lit(1)).alias("messages"),
                      F.count(F.when(F.col("link_is_text"), 1)).alias("accepted")))
    stored = (news_state(spark, folder).groupBy(F.col(merge.ARRIVAL + ".topic").alias("topic"))
              .agg(F.count(F.lit(1)).alias("stored")))
    return (per_topic.join(stored, "topic", "left")
            .select("topic", "messages", "accepted", (F.col("messages") - F.col("accepted")).alias("rejected"),
                    F.coalesce(F.col("stored"), F.lit(0)).cast("long").alias("stored")))


# ---------------------------------------------------------------- replies

def _replies(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "model_replies")


def extract_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored model reply's JSON span and whether it is one strict JSON object."""
    return enrich.extract_json(_replies(spark, folder))


def parse_model_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable model reply as its five normalised labels."""
    return enrich.parse_replies(_replies(spark, folder)).drop("metadata_json")


def normalize_impact(spark: SparkSession, folder: str) -> DataFrame:
    """The normalised expected impact of every usable reply."""
    return enrich.parse_replies(_replies(spark, folder)).select("link", "attempt", "impact")


def coerce_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The lower-cased entity list of every usable reply."""
    return enrich.parse_replies(_replies(spark, folder)).select("link", "attempt", "entities")


def enrichment_results(spark: SparkSession, folder: str, replies: DataFrame | None = None) -> DataFrame:
    """Per link of the replies: metadata, symbols and enriched_at of its first usable reply."""
    source = _replies(spark, folder) if replies is None else replies
    return enrich.enrichment_results(enrich.parse_replies(source), build_aliases(spark, folder))


def enriched_news(spark: SparkSession, folder: str, articles: DataFrame | None = None) -> DataFrame:
    """The news table after enrichment from the stored replies (reply time as enriched_at)."""
    target = news_state(spark, folder) if articles is None else articles
    return merge.apply_enrichment(target, enrichment_results(spark, folder))


def link_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """(link, symbols) for every article of the news table with a usable reply."""
    first = enrich.first_usable(enrich.parse_replies(_replies(spark, folder)))
    articles = first.join(news_state(spark, folder).select("link"), "link", "left_semi")
    return linking.link_symbols(articles.select("link", "entities"), build_aliases(spark, folder))


def enrich_news_from_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment of stored articles by their first usable reply, one row per enriched article."""
    return enrich.flatten_enrichment(enriched_news(spark, folder))


def apply_enrichment(spark: SparkSession, folder: str, now: datetime = ENRICHED_AT) -> DataFrame:
    """Every news row, patched in place where a result exists, with enriched_at = ``now``."""
    patched = merge.apply_enrichment(news_state(spark, folder), enrichment_results(spark, folder), now)
    return enrichment_status(patched)


def enrichment_status(articles: DataFrame) -> DataFrame:
    """Every article with whether it is enriched, and its labels."""
    return articles.select("link", F.col("metadata").isNotNull().alias("enriched"),
                           F.col("metadata.event_type").alias("event_type"),
                           F.col("metadata.impact").alias("impact"), "symbols", "enriched_at")


def enrichment_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Stored articles whose replies are all unusable, so later runs can skip them."""
    return enrich.enrichment_failures(news_state(spark, folder), _replies(spark, folder))


def pending_news(spark: SparkSession, folder: str, limit: int | None = RUN_SIZE) -> DataFrame:
    """Up to ``limit`` unenriched articles with the smallest links."""
    return news.pending_news(news_state(spark, folder), limit)


def build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """One chat prompt per pending article."""
    pending = news.pending_news(news_state(spark, folder), None)
    return pending.select("link", chat_messages(F.col("title"), F.col("summary")).alias("messages"))


def drain_pending_enrichment(spark: SparkSession, folder: str, run_size: int = RUN_SIZE) -> DataFrame:
    """Outcome of repeated runs of at most ``run_size`` pending articles in link order.

    Every run takes the next ``run_size`` untried articles, so the run that takes an article
    follows from its rank by link; the status is whether it has a usable reply.
    """
    articles = news_state(spark, folder).select("link")
    done = enrichment_results(spark, folder).select("link", F.lit(True).alias("_ok"))
    ranked = with_position(articles, [F.col("link")], "rank")
    return (ranked.join(done, "link", "left")
            .select("link",
                    F.when(F.col("_ok"), F.lit("enriched")).otherwise(F.lit("pending")).alias("status"),
                    (F.floor((F.col("rank") - 1) / run_size) + 1).cast("int").alias("run")))


# ---------------------------------------------------------------- model inference

def generate_model_replies(spark: SparkSession, folder: str, model_factory=None, limit: int | None = None) -> DataFrame:
    """Replies of a chat model to the prompts of the pending articles: (link, reply,
    generated_at). ``model_factory`` defaults to the offline keyword labeller."""
    from marketlens.operators.models import keyword_labeller
    pending = news.pending_news(news_state(spark, folder), limit)
    prompts = pending.select("link", chat_messages(F.col("title"), F.col("summary")).alias("messages"))
    return enrich.generate_replies(prompts, model_factory or keyword_labeller)


def enrich_news_with_model(spark: SparkSession, folder: str, model_factory=None, limit: int | None = None,
                           now: datetime | None = None) -> DataFrame:
    """Label pending articles with a model, then parse, normalise, link symbols and patch the
    news table; returns the enrichment of the articles that got a usable reply.

    The replies are checkpointed to the shared folder before use, so the model runs once even
    though the plan reads them twice, and a lost executor does not rerun inference.
    """
    from marketlens.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    stamp = now or datetime.now(timezone.utc)
    replies = (generate_model_replies(spark, folder, model_factory, limit)
               .select("link", F.lit(1).alias("attempt"), F.lit(stamp).alias("generated_at"), F.lit("model").alias("model"),
                       "reply")
               .checkpoint(eager=True))
    results = enrich.enrichment_results(enrich.parse_replies(replies), build_aliases(spark, folder))
    patched = merge.apply_enrichment(news_state(spark, folder), results, stamp)
    return enrich.flatten_enrichment(patched)


# ---------------------------------------------------------------- views

def news_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched articles flattened for display."""
    return news.news_feed(enriched_news(spark, folder))


def filter_news(spark: SparkSession, folder: str, event_types: list[str] | None = None,
                impacts: list[str] | None = None) -> DataFrame:
    """The news feed filtered by event types and impacts (defaults: economique, reglementaire; any impact)."""
    kinds = DEFAULT_EVENT_TYPES if event_types is None else event_types
    levels = DEFAULT_IMPACTS if impacts is None else impacts
    return news.filter_news(news_feed(spark, folder), kinds, levels)


def filtered_news_count(spark: SparkSession, folder: str, event_types: list[str] | None = None,
                        impacts: list[str] | None = None) -> DataFrame:
    """How many feed rows the filter keeps, and the feed's total."""
    kinds = DEFAULT_EVENT_TYPES if event_types is None else event_types
    levels = DEFAULT_IMPACTS if impacts is None else impacts
    return news.filtered_count(news_feed(spark, folder), kinds, levels)


def news_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct event types and impacts offered as filter choices."""
    return news.news_facets(news_feed(spark, folder))


def symbol_news_impact_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched articles per linked symbol and expected impact."""
    return news.symbol_impact_counts(enriched_news(spark, folder))


# DuckDB statement of the news table: the last accepted message of each link by arrival.
NEWS_TABLE_SQL = """
WITH d AS (
  SELECT topic, "partition", "offset", "timestamp", try_cast(decode(value) AS JSON) AS t
  FROM news_messages WHERE topic IN ('news.finance', 'news.world')
),
a AS (
  SELECT *, CASE WHEN ok THEN json_extract_string(t, '$.link') END AS link FROM (
    SELECT *, coalesce(json_type(t) = 'OBJECT', false) AS ok FROM d)
  WHERE CASE WHEN ok THEN json_type(t, '$.link') END = 'VARCHAR'
)
SELECT link, json_extract_string(t, '$.source') AS source, json_extract_string(t, '$.title') AS title,
       json_extract_string(t, '$.summary') AS summary, json_extract_string(t, '$.published') AS published,
       CASE topic WHEN 'news.finance' THEN 'finance' ELSE 'evenement' END AS category, "timestamp" AS ingested_at
FROM a
QUALIFY row_number() OVER (PARTITION BY link ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, topic DESC) = 1
"""


# DuckDB statement of the article messages that are JSON objects, with their link check.
OBJECT_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp", t, json_type(t, '$.link') = 'VARCHAR' AS link_ok
FROM (SELECT *, try_cast(decode(value) AS JSON) AS t FROM news_messages
      WHERE topic IN ('news.finance', 'news.world'))
WHERE json_type(t) = 'OBJECT'
"""

# DuckDB statement of the decoded articles, over ``{objects}``.
DECODED_ARTICLES_SQL = """
SELECT topic, "partition", "offset", json_extract_string(t, '$.source') AS source,
       json_extract_string(t, '$.title') AS title, json_extract_string(t, '$.summary') AS summary,
       json_extract_string(t, '$.link') AS link, json_extract_string(t, '$.published') AS published,
       CASE topic WHEN 'news.finance' THEN 'finance' ELSE 'evenement' END AS category,
       "timestamp" AS ingested_at
FROM ({objects})
"""

# DuckDB statement of the per-topic ingestion counts, over ``{objects}`` and ``{news}``.
INGEST_COUNTS_SQL = """
WITH m AS (SELECT topic, count(*) AS messages FROM news_messages
           WHERE topic IN ('news.finance', 'news.world') GROUP BY topic),
     a AS (SELECT topic, count(*) AS accepted FROM ({objects}) WHERE link_ok GROUP BY topic),
     s AS (SELECT CASE category WHEN 'finance' THEN 'news.finance' ELSE 'news.world' END AS topic,
                  count(*) AS stored FROM ({news}) GROUP BY 1)
SELECT m.topic, m.messages, coalesce(a.accepted, 0) AS accepted,
       m.messages - coalesce(a.accepted, 0) AS rejected, coalesce(s.stored, 0) AS stored
FROM m LEFT JOIN a USING (topic) LEFT JOIN s USING (topic)
"""


def sql_statements() -> dict[str, str]:
    """DuckDB statements of the news ingestion jobs, over the input tables as views."""
    return {
        "ingest_news_stream": NEWS_TABLE_SQL,
        "decode_news": DECODED_ARTICLES_SQL.replace("{objects}", OBJECT_MESSAGES_SQL),
        "news_ingest_counts": INGEST_COUNTS_SQL.replace("{objects}", OBJECT_MESSAGES_SQL).replace("{news}", NEWS_TABLE_SQL),
    }
