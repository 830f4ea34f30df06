"""Input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.tables import read_input


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Input table ``name`` of ``folder`` with its declared schema."""
    return read_input(spark, folder, name)
