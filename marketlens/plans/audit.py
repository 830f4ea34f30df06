"""Audit of stored tables against the rules that files do not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import validate

#: Schema, key and text limits of each table that can be audited.
TABLES = {"assets": (schemas.ASSETS, ["symbol"], schemas.ASSET_LIMITS),
          "quotes": (schemas.QUOTES, ["symbol", "ts"], {"symbol": schemas.SYMBOL_LIMIT}),
          "daily_bars": (schemas.DAILY_BARS, ["symbol", "trade_date"], {"symbol": schemas.SYMBOL_LIMIT})}
#: Rules of the report, by the ending of the codes that they sum up.
RULES = {"null_key": "null_key", "duplicate_key": "duplicate_key", "too_long": "_too_long", "price_out_of_range": "_out_of_range",
         "unknown_symbol": "unknown_symbol"}


def _ends(ending: str) -> Column:
    return F.exists("reasons", lambda reason: reason.endswith(ending))


def audit_tables(tables: dict[str, DataFrame], output: str) -> DataFrame:
    """How many rows of each table break each rule: ``table_name, rule, rows``, 0 included.

    The offending rows are written below ``output``, one folder per table, with ``reasons``; the tables stay as they
    are. A symbol is unknown if the audited assets do not have it. A row that breaks a rule twice counts once.
    """
    reports = []
    for name, df in tables.items():
        checked = validate.mark_assets(validate.broken_rules(df, *TABLES[name]), tables["assets"])
        unknown = F.when(F.col("symbol").isNotNull() & ~F.col("is_asset"), F.array(F.lit("unknown_symbol"))).otherwise(F.array().cast("array<string>"))
        offending = checked.withColumn("reasons", F.array_sort(F.concat("reasons", unknown))).drop("is_asset").where(F.size("reasons") > 0)
        offending.write.parquet(f"{output}/{name}")
        written = df.sparkSession.read.schema(offending.schema).parquet(f"{output}/{name}")
        counts = written.agg(*(F.count_if(_ends(end)).alias(rule) for rule, end in RULES.items()))
        reports.append(counts.select(F.lit(name).alias("table_name"), "*").unpivot("table_name", list(RULES), "rule", "rows"))
    return reduce(DataFrame.unionByName, reports)
