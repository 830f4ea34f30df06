"""Batch inference with a pluggable model and the enrichment that follows."""

import json

from pyspark.sql import functions as F

from marketlens.functions.prompts import EVENT_TYPES, IMPACTS, chat_messages
from marketlens.operators.enrich import generate_replies
from marketlens.operators.models import keyword_labeller
from marketlens.plans import jobs, news
from marketlens.sources.keyed import KeyedTables
from marketlens.streaming.news import NewsBatchWriter, read_news


def echo_model():
    """A made-up model for the test: labels every article the same way, naming its title."""
    def generate(chats):
        out = []
        for chat in chats:
            user = chat[-1]["content"]
            title = user.split('Titre: "', 1)[1].split('"\n', 1)[0]
            out.append("Voici: " + json.dumps({"type_evenement": "economique", "impact_attendu": "UP",
                                                "actifs_concernes": [title], "localisation": "", "resume": ""}))
        return out
    return generate


def test_generate_replies_one_per_pending_article(spark, sf0001):
    replies = news.generate_model_replies(spark, sf0001, echo_model).collect()
    pending = news.pending_news(spark, sf0001, None).count()
    assert len(replies) == pending and len({r.link for r in replies}) == pending


def test_enrich_with_model_normalises_and_links(spark, sf0001):
    rows = news.enrich_news_with_model(spark, sf0001, echo_model).collect()
    assert rows and all(r.impact == "hausse" and r.event_type == "economique" for r in rows)
    assert all(r.entities == [t.lower() for t in r.entities] for r in rows)


def test_keyword_labeller_answers_in_the_requested_shape():
    chats = [[{"role": "system", "content": "s"},
              {"role": "user", "content": 'x\nTitre: "Acme: record rally"\nRésumé: earnings beat'}]]
    reply = json.loads(keyword_labeller()(chats)[0])
    assert reply["impact_attendu"] == "hausse" and reply["actifs_concernes"] == ["Acme"]
    assert set(reply) == {"type_evenement", "impact_attendu", "actifs_concernes", "localisation", "resume"}


def named_model(name):
    """A made-up model that answers with its own name."""
    return lambda: lambda chats: [name] * len(chats)


def test_models_answer_as_themselves_in_several_tasks(spark):
    prompts = spark.range(200).coalesce(1).select(
        F.col("id").cast("string").alias("link"), chat_messages(F.lit("t"), F.lit("s")).alias("messages"))
    for name in ("first", "second"):
        replies = generate_replies(prompts, named_model(name), tasks=4).withColumn("task", F.spark_partition_id())
        rows = replies.select("reply", "task").collect()
        assert {r.reply for r in rows} == {name} and len({r.task for r in rows}) == 4


def test_prompt_names_labels_and_keys_and_ends_with_the_article(spark):
    system, user = spark.range(1).select(chat_messages(F.lit("A \"b\""), F.lit(None).cast("string")).alias("m")).first().m
    assert (system.role, user.role) == ("system", "user")
    for word in (*EVENT_TYPES, *IMPACTS, "type_evenement", "impact_attendu", "actifs_concernes", "localisation", "resume"):
        assert word in user.content
    assert user.content.endswith('Titre: "A "b""\nRésumé: ')


def test_later_runs_go_past_articles_without_a_usable_reply(spark, sf0001, scratch_dir):
    store = KeyedTables(spark, f"{scratch_dir}/tables")
    NewsBatchWriter(store)(spark.read.parquet(f"{sf0001}/news_messages.parquet"), 0)
    aliases = news.build_aliases(spark, sf0001)
    assert jobs.enrich_with_model_job(spark, store, aliases, named_model("no record"), 20) == 0
    assert jobs.enrich_with_model_job(spark, store, aliases, echo_model, 5) == 5
    first = [r.link for r in read_news(spark, store.root).orderBy("link").limit(25).collect()]
    assert [r.link for r in read_news(spark, store.root).where("metadata is not null").orderBy("link").collect()] == first[20:]
