"""Keywords of assets, and linking articles to assets through their named entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Length of the pieces by which keywords are looked up in entities.
GRAM = 3


def build_aliases(assets: DataFrame, manual: DataFrame) -> DataFrame:
    """(symbol, keyword): each asset's lower-cased name and the lower-cased first word of
    its name (punctuation kept), plus the manual aliases of symbols that are assets.

    Names that are empty or white space only add nothing; the ticker is not a keyword.
    """
    named = F.col("name").isNotNull() & ~F.col("name").rlike(r"(?U)^\s*$")
    first = F.regexp_extract("name", r"(?U)^\s*(\S+)", 1)
    # The assets are read once for all keywords: their merge sorts, and in a union every branch would repeat it and
    # hold memory in the same task. The manual aliases are written by hand, so they are few.
    known = assets.select("symbol", "name").join(F.broadcast(manual.select("symbol", "keyword")), "symbol", "left")
    keywords = F.array(F.when(named, F.lower("name")), F.when(named, F.lower(first)), F.col("keyword"))
    return known.select("symbol", F.explode(keywords).alias("keyword")).where(F.length("keyword") > 0).distinct()


def pieces(text: Column, size: int = GRAM) -> Column:
    """The distinct pieces of ``size`` characters in a text; the text itself if it is no longer."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(text, at, size)))


def keyed_aliases(aliases: DataFrame) -> DataFrame:
    """``aliases`` with ``gram``: the piece of each keyword that the fewest keywords have.

    Keywords that begin alike, as names of one group of companies do, are thus told apart by what differs.
    """
    spread = aliases.select("keyword").distinct().select("keyword", F.explode(pieces(F.col("keyword"))).alias("gram"))
    common = spread.groupBy("gram").agg(F.count(F.lit(1)).alias("_keywords"))
    rarest = spread.join(common, "gram").groupBy("keyword").agg(F.min(F.struct("_keywords", "gram"))["gram"].alias("gram"))
    return aliases.select("symbol", "keyword").join(rarest, "keyword")


def candidates(entities: DataFrame, aliases: DataFrame) -> DataFrame:
    """(entity, symbol, keyword) for each distinct entity and the keywords whose rarest piece it has."""
    found = entities.select(F.explode("entities").alias("entity")).where(F.col("entity").isNotNull()).distinct()
    # Keywords shorter than a piece are pieces themselves.
    every = F.concat(*(pieces(F.col("entity"), size) for size in range(1, GRAM + 1)))
    grams = found.select("entity", F.explode(F.array_distinct(every)).alias("gram"))
    return grams.join(keyed_aliases(aliases), "gram").select("entity", "symbol", "keyword")


def entity_matches(entities: DataFrame, aliases: DataFrame) -> DataFrame:
    """(entity, symbol) pairs, for each distinct entity, of the symbols with a keyword inside it.

    Substring matching is a theta join. Rather than pairing every entity with every keyword, an equi-join on
    the keyword's rarest piece yields the few that can occur in the entity, and ``contains`` confirms them.
    """
    return candidates(entities, aliases).where(F.col("entity").contains(F.col("keyword"))).select("entity", "symbol").distinct()


def link_symbols(entities: DataFrame, aliases: DataFrame) -> DataFrame:
    """(link, symbols): per article, the symbols with a keyword inside one of its entities,
    each once, sorted by code point; [] when none match."""
    matches = entity_matches(entities, aliases)
    pairs = entities.select("link", F.explode_outer("entities").alias("entity"))
    return (pairs.join(matches, "entity", "left")
            .groupBy("link")
            .agg(F.array_sort(F.collect_set("symbol")).alias("symbols")))


def review_entities(entities: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per distinct entity of ``entities(link, entities)``: ``entity, articles, symbols, doubtful``.

    ``symbols`` have a keyword inside the entity. Those whose keywords only occur inside words, with a letter or digit
    directly before or after, are ``doubtful``: "eth" in "netherlands" is, in "eth price" it is not.
    """
    named = (entities.select("link", F.explode(F.array_distinct("entities")).alias("entity")).where(F.col("entity").isNotNull())
             .groupBy("entity").agg(F.count(F.lit(1)).alias("articles")))
    # A quoted keyword stands for itself in the pattern, also if it holds the mark that ends a quotation.
    quoted = F.concat(F.lit("\\Q"), F.replace("keyword", F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    whole = F.concat(F.lit(r"(?<![\p{L}\p{Nd}])"), quoted, F.lit(r"(?![\p{L}\p{Nd}])"))
    matches = (candidates(entities, aliases).where(F.col("entity").contains(F.col("keyword")))
               .groupBy("entity", "symbol").agg(F.bool_or(F.rlike("entity", whole)).alias("clear"))
               .groupBy("entity").agg(F.array_sort(F.collect_set("symbol")).alias("symbols"),
                                      F.array_sort(F.collect_set(F.when(~F.col("clear"), F.col("symbol")))).alias("doubtful")))
    none = F.array().cast("array<string>")
    return named.join(matches, "entity", "left").select(
        "entity", "articles", F.coalesce("symbols", none).alias("symbols"), F.coalesce("doubtful", none).alias("doubtful"))
