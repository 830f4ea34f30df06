"""Mixing sources to target weights by Pareto order sampling.

Each document of a source is wanted equally often: the source's target words over its own words. The
whole part of that number is given to every document as certain copies. For the rest, documents are
ranked by random odds over inclusion odds (Rosén, 1997) and taken in that order until the words still
missing are reached, which fixes the size of the sample instead of leaving it to chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
#: Rank classes per source in which words are added up before single documents are looked at.
RANK_CLASSES = 65_536


def source_targets(sizes: DataFrame, max_copies: float = MAX_COPIES) -> DataFrame:
    """Words wanted of each source, from ``source, source_size, weight``; adds ``target``.

    The sources share the sum of all sizes by weight. No target exceeds ``max_copies`` times the
    source's size; what a source cannot take is shared among the others by weight, until none is above.
    The shares are found in one pass over the sources in the order in which they reach their bound. This
    table has one row per source, so a single task holds it.
    """
    bound = F.col("source_size") * F.lit(float(max_copies))
    by_bound = Window.partitionBy(F.lit(0)).orderBy(F.col("_bound") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy(F.lit(0))
    earlier = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("_bound").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    # The level rises as long as it is above the next bound, and falls from there on.
    return sizes.withColumn("_bound", bound).withColumn("_level", level).withColumn(
        "target", F.least("_bound", F.max("_level").over(whole) * F.col("weight"))).drop("_bound", "_level")


def cycling_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight``: the given weights in turn, over sources in code point order, null last."""
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def _pareto_rank(draw: Column, share: Column) -> Column:
    """Random odds over inclusion odds, mapped to (0, 1) in the same order."""
    uniform = (F.shiftrightunsigned(draw, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    ratio = (uniform / (1 - uniform)) * ((1 - share) / share)
    return ratio / (1 + ratio)


def measured(docs: DataFrame, seed: int = 17, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``_size``, its words (null text: 0), and ``_draw``, a random number fixed by id and text."""
    return docs.withColumns({
        "_size": F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long"),
        "_draw": F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))})


def plan_mix(rows: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per source of ``rows(source, _size, _draw)``: size, target, certain copies and the last rank taken.

    Words are first added up per source and rank class; only the class in which the target is reached is
    looked at document by document, so no task orders a whole source.
    """
    sizes = rows.groupBy("source").agg(F.sum("_size").alias("source_size"))
    times = F.coalesce(F.expr("try_divide(target, source_size)"), F.lit(0.0))
    sources = materialize(source_targets(cycling_weights(sizes), max_copies).select(
        F.col("source").alias("_source"), "source_size", "target", F.floor(times).cast("int").alias("_certain"),
        (times - F.floor(times)).alias("_open")), "mixing-targets")
    ranked = (rows.join(sources.where("_open > 0"), F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_rank", _pareto_rank(F.col("_draw"), F.col("_open")))
              .withColumn("_class", F.floor(F.col("_rank") * RANK_CLASSES).cast("int")))
    classes = ranked.groupBy("_source", "_class").agg(
        F.sum("_size").alias("_words"), F.first(F.col("_open") * F.col("source_size")).alias("_missing"))
    before = F.sum("_words").over(Window.partitionBy("_source").orderBy("_class")) - F.col("_words")
    last = materialize(classes.withColumn("_before", before).where(
        (F.col("_before") < F.col("_missing")) & (F.col("_before") + F.col("_words") >= F.col("_missing"))
    ).select(F.col("_source").alias("_of"), F.col("_class").alias("_last"), "_before", "_missing"), "mixing-classes")
    edge = ranked.join(last, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_class") == F.col("_last")))
    ties = edge.groupBy("_of", "_last", "_before", "_missing", "_rank").agg(F.sum("_size").alias("_words"))
    # A document is taken if that brings the sum nearer to what is missing.
    middle = F.col("_before") + F.sum("_words").over(Window.partitionBy("_of").orderBy("_rank")) - F.col("_words") / 2
    cuts = ties.withColumn("_taken", middle <= F.col("_missing")).groupBy("_of", "_last").agg(
        F.max(F.when(F.col("_taken"), F.col("_rank"))).alias("_rank"))
    cuts = cuts.select("_of", F.coalesce("_rank", F.col("_last") / RANK_CLASSES).alias("_cut"))
    return materialize(sources.join(cuts, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of"), "mixing-plan")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to measured rows; the plan has one row per source."""
    chosen = F.coalesce(_pareto_rank(F.col("_draw"), F.col("_open")) <= F.col("_cut"), F.lit(False))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.col("_certain") + F.when(F.col("_open") > 0, chosen.cast("int")).otherwise(0))
            .drop("_source", "_certain", "_open", "_cut"))


def mix_sources(docs: DataFrame, seed: int = 17, max_copies: int = MAX_COPIES) -> DataFrame:
    """How often each row of ``docs(doc_id, text, source)`` enters the mix.

    Returns ``doc_id, source, size, source_size, target, copies``. Every source's words taken differ from
    its target by at most half of the document at which the target is reached. What is taken depends on
    ids, texts and ``seed`` only, so reruns agree, and rows equal in id and text are taken or left
    together. A null source is a source of its own. An empty table gives no rows; further columns are
    ignored.
    """
    rows = materialize(measured(docs.select("doc_id", "text", "source"), seed).drop("text"), "mixing")
    return with_copies(rows, plan_mix(rows, max_copies)).select(
        "doc_id", "source", F.col("_size").alias("size"), "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, seed: int = 17, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, numbered from 1.

    All columns of ``docs`` keep their values. The number is called ``copy``, with as many underscores
    behind it as it takes to differ from them.
    """
    number = "copy"
    while number in docs.columns:
        number += "_"
    rows = measured(docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("_row")), seed)
    plan = plan_mix(materialize(rows.select("source", "_size", "_draw"), "mixing"), max_copies)
    taken = with_copies(rows.select("source", "_size", "_draw", "_row"), plan).where("copies > 0")
    return taken.select("_row.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(number))
