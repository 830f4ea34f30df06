"""Reading input tables and replacing stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens import schemas


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Input table ``name`` from ``<folder>/<name>.parquet`` with its declared schema.

    Declaring the schema skips inference, and selecting columns downstream prunes the scan.
    """
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, location: str, table: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """A stored table: a Parquet folder, or a JDBC table read in parallel through ``options``
    such as partitionColumn/lowerBound/upperBound/numPartitions."""
    if fmt == "jdbc":
        return spark.read.format("jdbc").options(url=location, dbtable=table, **(options or {})).load()
    return spark.read.format(fmt).options(**(options or {})).load(f"{location.rstrip('/')}/{table}")


def replace_table(df: DataFrame, location: str, table: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> None:
    """Replace a table's contents, keeping a JDBC table's definition (truncate, then insert)."""
    if fmt == "jdbc":
        (df.write.format("jdbc").mode("overwrite")
         .options(url=location, dbtable=table, truncate="true", **(options or {})).save())
        return
    df.write.format(fmt).mode("overwrite").options(**(options or {})).save(f"{location.rstrip('/')}/{table}")
