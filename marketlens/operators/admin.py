"""Renaming and deleting assets while keeping the fact tables consistent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_symbols(assets: DataFrame, facts: dict[str, DataFrame], requests: DataFrame
                   ) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Apply (old_symbol, new_symbol) requests to the assets and every fact table together.

    A request is refused as 'unknown' when its old symbol is not an asset, and as 'exists'
    when its new symbol is an asset or the target of another request. Accepted requests
    apply together. Returns (report, assets, facts); the report has one row per request with
    status, reason and ``moved``, the fact rows that now carry the new symbol.
    """
    known = assets.select(F.col("symbol").alias("_s")).distinct()
    targets = requests.groupBy("new_symbol").agg(F.count(F.lit(1)).alias("_claims"))
    checked = (requests
               .join(known.withColumn("_old_known", F.lit(True)), requests["old_symbol"] == F.col("_s"), "left").drop("_s")
               .join(known.withColumn("_new_taken", F.lit(True)), requests["new_symbol"] == F.col("_s"), "left").drop("_s")
               .join(targets, "new_symbol", "left"))
    reason = (F.when(F.col("_old_known").isNull(), F.lit("unknown"))
              .when(F.col("_new_taken").isNotNull() | (F.col("_claims") > 1), F.lit("exists")))
    decided = checked.withColumn("reason", reason)
    accepted = decided.where(F.col("reason").isNull()).select(
        F.col("old_symbol").alias("_old"), F.col("new_symbol").alias("_new"))

    def follow(df: DataFrame) -> DataFrame:
        joined = df.join(accepted, df["symbol"] == accepted["_old"], "left")
        return joined.withColumn("symbol", F.coalesce(F.col("_new"), F.col("symbol"))).drop("_old", "_new").select(*df.columns)

    new_facts = {name: follow(df) for name, df in facts.items()}
    carried = None
    for df in new_facts.values():
        rows = df.select("symbol").join(accepted.select(F.col("_new").alias("symbol")), "symbol", "left_semi")
        carried = rows if carried is None else carried.unionByName(rows)
    moved = carried.groupBy("symbol").agg(F.count(F.lit(1)).alias("_moved"))
    report = (decided.join(moved, decided["new_symbol"] == moved["symbol"], "left")
              .select("old_symbol", "new_symbol",
                      F.when(F.col("reason").isNull(), F.lit("renamed")).otherwise(F.lit("refused")).alias("status"),
                      "reason",
                      F.when(F.col("reason").isNull(), F.coalesce(F.col("_moved"), F.lit(0))).otherwise(F.lit(0))
                      .cast("long").alias("moved")))
    return report, follow(assets), new_facts


def delete_assets(assets: DataFrame, symbols: DataFrame, facts: list[DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Delete the requested symbols unless a fact row still references them.

    Returns (report, remaining assets); the report has one row per distinct requested symbol
    with status 'unknown', 'blocked' or 'deleted'. Only requested symbols are looked up in
    the fact tables, so the check reads each fact table once through a semi-join.
    """
    wanted = symbols.select("symbol").distinct()
    referenced = None
    for df in facts:
        rows = df.select("symbol").join(wanted, "symbol", "left_semi").distinct()
        referenced = rows if referenced is None else referenced.unionByName(rows)
    referenced = referenced.distinct().withColumn("_ref", F.lit(True))
    known = assets.select("symbol").distinct().withColumn("_known", F.lit(True))
    report = (wanted.join(known, "symbol", "left").join(referenced, "symbol", "left")
              .select("symbol", F.when(F.col("_known").isNull(), F.lit("unknown"))
                      .when(F.col("_ref").isNotNull(), F.lit("blocked")).otherwise(F.lit("deleted")).alias("status")))
    deleted = report.where(F.col("status") == "deleted").select("symbol")
    return report, assets.join(deleted, "symbol", "left_anti")


def current_symbols(df: DataFrame, renames: DataFrame) -> DataFrame:
    """Rows under the present symbols of their assets; ``renames(symbol, name)`` lists the renamed ones."""
    return _mapped(df, renames.select(F.col("symbol").alias("_from"), F.col("name").alias("_to")))


def stored_symbols(df: DataFrame, renames: DataFrame) -> DataFrame:
    """Rows under the symbols that the stored tables use, whichever of an asset's symbols they came with."""
    return _mapped(df, renames.select(F.col("name").alias("_from"), F.col("symbol").alias("_to")))


def _mapped(df: DataFrame, pairs: DataFrame) -> DataFrame:
    # The pairs, one for each renamed asset, go to the rows: by symbol, most quotes could meet in a few tasks.
    return df.join(F.broadcast(pairs), df["symbol"] == pairs["_from"], "left").withColumn("symbol", F.coalesce("_to", "symbol")).select(*df.columns)


def extended_renames(renames: DataFrame, report: DataFrame) -> DataFrame:
    """``renames`` after the requests that ``report`` accepted. An asset renamed back needs no entry."""
    accepted = report.where(F.col("status") == "renamed").select(F.col("old_symbol").alias("_old"), F.col("new_symbol").alias("_new"))
    both = renames.join(accepted, renames["name"] == accepted["_old"], "full_outer")
    return (both.select(F.coalesce("symbol", "_old").alias("symbol"), F.coalesce("_new", "name").alias("name"))
            .where(F.col("symbol") != F.col("name")))
