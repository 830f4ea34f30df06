"""Model replies -> article labels, and batch inference with a pluggable model."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import json as J
from marketlens.functions.labels import coerce_entities, label_text, normalize_impact
from marketlens.operators.linking import link_symbols


def extract_json(replies: DataFrame) -> DataFrame:
    """(link, attempt, span, parsed): the first-'{'-to-last-'}' span of each reply and whether
    it is exactly one strict JSON object."""
    spans = replies.select("link", "attempt", J.object_span(F.col("reply")).alias("span"))
    return (J.with_strict_object(spans, F.col("span"), "_obj")
            .select("link", "attempt", "span", F.col("_obj").isNotNull().alias("parsed")))


def parse_replies(replies: DataFrame, *carry: str) -> DataFrame:
    """Every usable reply (a strict JSON object with at least one key) as labels.

    Columns: link, attempt, generated_at, event_type, impact, entities, location, summary and
    metadata_json, the reply's JSON object as written; the ``carry`` columns are passed through.
    Unusable replies give no row.
    """
    spanned = replies.select("link", "attempt", "generated_at", *carry, J.object_span(F.col("reply")).alias("span"))
    with_obj = J.with_strict_object(spanned, F.col("span"), "obj")
    usable = with_obj.where(F.col("obj").isNotNull() & (F.schema_of_variant("obj") != "ARRAY<OBJECT<>>"))
    obj, at = F.col("obj"), J.IN_ARRAY
    return usable.select(
        "link", "attempt", "generated_at",
        label_text(obj, "type_evenement", at).alias("event_type"),
        normalize_impact(obj, at).alias("impact"),
        coerce_entities(obj, F.col("span"), at).alias("entities"),
        label_text(obj, "localisation", at).alias("location"),
        label_text(obj, "resume", at).alias("summary"),
        F.col("span").alias("metadata_json"), *carry,
    )


def first_usable(parsed: DataFrame) -> DataFrame:
    """Per link, its usable reply with the smallest attempt."""
    cols = [c for c in parsed.columns if c != "link"]
    return (parsed.groupBy("link").agg(F.min_by(F.struct(*cols), F.col("attempt")).alias("_r"))
            .select("link", "_r.*"))


def enrichment_results(parsed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per link with a usable reply: metadata, metadata_json, symbols and enriched_at (the
    reply's generation time), from its first usable reply."""
    first = first_usable(parsed)
    linked = link_symbols(first.select("link", "entities"), aliases)
    return (first.join(linked, "link", "left")
            .select("link",
                    F.struct(F.col("event_type"), F.col("impact"), F.col("entities"), F.col("location"),
                             F.col("summary")).cast(schemas.METADATA).alias("metadata"),
                    "metadata_json",
                    F.coalesce(F.col("symbols"), F.array().cast("array<string>")).alias("symbols"),
                    F.col("generated_at").alias("enriched_at")))


def flatten_enrichment(news: DataFrame) -> DataFrame:
    """Enriched rows of a news table as (link, event_type, impact, entities, location,
    summary, symbols, enriched_at)."""
    return (news.where(F.col("metadata").isNotNull())
            .select("link", "metadata.event_type", "metadata.impact", "metadata.entities",
                    "metadata.location", "metadata.summary", "symbols", "enriched_at"))


def enrichment_failures(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """Articles with replies of which none is usable: (link, attempts, last_generated_at).

    Articles without replies and enriched articles give no row.
    """
    usable = parse_replies(replies).select("link", F.lit(True).alias("_usable")).distinct()
    per_link = (replies.join(usable, "link", "left")
                .groupBy("link")
                .agg(F.count(F.lit(1)).alias("attempts"), F.max("generated_at").alias("last_generated_at"),
                     F.max(F.coalesce(F.col("_usable"), F.lit(False))).alias("_any")))
    pending = articles.where(F.col("metadata").isNull()) if "metadata" in articles.columns else articles
    return (per_link.where(~F.col("_any"))
            .join(pending.select("link"), "link", "left_semi")
            .select("link", "attempts", "last_generated_at"))


# ---------------------------------------------------------------- batch inference

Model = Callable[[list[list[dict]]], list[str]]


def generate_replies(prompts: DataFrame, model_factory: Callable[[], Model], batch_size: int = 16,
                     generated_at: datetime | None = None, tasks: int | None = None) -> DataFrame:
    """Run a chat model over (link, messages) prompts: (link, reply, generated_at).

    The prompts are dealt over ``tasks`` tasks, by default as many as the cluster runs at once.
    ``model_factory`` is called once per call and Python worker process and must return a function
    from a list of chat-message lists to the newly generated text of each. Prompts reach the
    workers in Arrow batches through ``mapInPandas``; only the prompt columns are shipped.
    The output is not deterministic in general, so callers materialise it once before using
    it in more than one place.
    """
    stamp, key = generated_at, uuid.uuid4().hex
    tasks = tasks or prompts.sparkSession.sparkContext.defaultParallelism

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _cached_model(key, model_factory)
        for frame in batches:
            for start in range(0, len(frame), batch_size):
                part = frame.iloc[start:start + batch_size]
                chats = [[{"role": m["role"], "content": m["content"]} for m in msgs] for msgs in part["messages"]]
                texts = model(chats)
                yield pd.DataFrame({"link": part["link"].to_numpy(), "reply": list(texts)})

    out = prompts.select("link", "messages").repartition(tasks).mapInPandas(run, "link string, reply string")
    when = F.current_timestamp() if stamp is None else F.lit(stamp)
    return out.withColumn("generated_at", when)


_MODELS: dict[str, Model] = {}


def _cached_model(key: str, factory: Callable[[], Model]) -> Model:
    """The model of one inference call, loaded on first use in a worker and reused by its later tasks."""
    if key not in _MODELS:
        _MODELS.clear()
        _MODELS[key] = factory()
    return _MODELS[key]
