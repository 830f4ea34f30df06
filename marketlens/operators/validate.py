"""Integrity rules of the keyed tables: reasons for rejecting rows, and conformance."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from marketlens import schemas
from marketlens.functions.time import to_utc
from marketlens.operators.decode import QUOTE_PRICES, price_out_of_range


def reasons_array(*checks: tuple[Column, str]) -> Column:
    """Sorted array of the codes whose check is true.

    The checks are laid out in code order up front, so no per-row sort is needed.
    """
    codes = [F.when(check, F.lit(code)) for check, code in sorted(checks, key=lambda pair: pair[1])]
    return F.array_compact(F.array(*codes))


def mark_assets(df: DataFrame, assets: DataFrame, column: str = "symbol", flag: str = "is_asset") -> DataFrame:
    """Add ``flag``: whether ``column`` is an asset symbol (exact comparison).

    The symbols, one short text per asset, are sent to every executor. So the rows of ``df`` stay where they are,
    and those of a heavily traded symbol do not meet in one task.
    """
    known = assets.select(F.col("symbol").alias("_asset_symbol")).distinct().withColumn(flag, F.lit(True))
    return (df.join(F.broadcast(known), df[column] == known["_asset_symbol"], "left")
            .drop("_asset_symbol")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def quote_checks(decoded: DataFrame, assets: DataFrame) -> DataFrame:
    """Decoded quote messages with ``ts`` and ``reasons``, the sorted rejection codes.

    'not_json' stands alone; otherwise every code that applies is listed: missing_symbol,
    symbol_too_long, unknown_symbol, bad_timestamp, bad_volume, price_out_of_range.
    """
    marked = mark_assets(decoded, assets).withColumn("ts", to_utc(F.col("quote_time")))
    out_of_range = F.lit(False)
    for price in QUOTE_PRICES:
        out_of_range = out_of_range | price_out_of_range(F.col(price))
    listed = reasons_array(
        (F.col("symbol").isNull(), "missing_symbol"),
        (F.length("symbol") > schemas.SYMBOL_LIMIT, "symbol_too_long"),
        (F.col("symbol").isNotNull() & ~F.col("is_asset"), "unknown_symbol"),
        (F.col("ts").isNull(), "bad_timestamp"),
        (F.col("volume_not_integer"), "bad_volume"),
        (out_of_range, "price_out_of_range"),
    )
    reasons = F.when(~F.col("is_object"), F.array(F.lit("not_json"))).otherwise(listed)
    return marked.withColumn("reasons", reasons)


def length_reasons(df: DataFrame, limits: dict[str, int]) -> Column:
    """Sorted '<column>_too_long' codes of the columns longer than their limit."""
    return reasons_array(*[(F.length(c) > n, f"{c}_too_long") for c, n in sorted(limits.items())])


def broken_rules(df: DataFrame, schema: StructType, key: list[str], limits: dict[str, int] | None = None) -> DataFrame:
    """``df`` with ``reasons``, the sorted codes of the rules that a row breaks as a row of a table with ``schema``.

    'null_key' and 'duplicate_key' concern the key; all rows of a repeated key have the latter. '<column>_too_long'
    marks texts beyond their limit and '<column>_out_of_range' numbers that don't fit the decimal column they go to.
    Keys are counted by partial aggregation and only repeated ones are joined back.
    """
    whole = reduce(and_, (F.col(c).isNotNull() for c in key))
    repeated = (df.where(whole).groupBy(*[F.col(c).alias(f"_key_{c}") for c in key]).agg(F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > 1))
    joined = df.join(repeated, reduce(and_, (df[c] == repeated[f"_key_{c}"] for c in key)), "left")
    checks = [(~whole, "null_key"), (F.col("_rows").isNotNull(), "duplicate_key")]
    checks += [(F.length(c) > n, f"{c}_too_long") for c, n in (limits or {}).items() if c in df.columns]
    for field in schema.fields:
        if isinstance(field.dataType, DecimalType) and field.name in df.columns:
            value = F.col(field.name)
            number = F.when(~F.isnan(value.cast("double")), value)
            checks.append((number.isNotNull() & number.try_cast(field.dataType).isNull(), f"{field.name}_out_of_range"))
    return joined.withColumn("reasons", reasons_array(*checks)).select(*df.columns, "reasons")


def conform_table(df: DataFrame, schema: StructType, key: list[str], limits: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected with ``reasons``) by the rules of ``broken_rules``."""
    flagged = broken_rules(df, schema, key, limits)
    return flagged.where(F.size("reasons") == 0).drop("reasons"), flagged.where(F.size("reasons") > 0)


def check_asset_references(facts: DataFrame, assets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split fact rows into (rows whose symbol is an asset, orphans)."""
    known = assets.select("symbol").distinct()
    return facts.join(known, "symbol", "left_semi"), facts.join(known, "symbol", "left_anti")


def load_counts(df: DataFrame, by: list[str]) -> DataFrame:
    """Row counts per group of ``by`` with subtotals and a grand total (NULL group columns),
    computed in one partially combined aggregation."""
    return df.rollup(*by).agg(F.count(F.lit(1)).alias("rows"))
