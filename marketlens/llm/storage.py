"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.session import run_folder


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder and read it back.

    This cuts the lineage: later stages reread the files, so a lost executor costs no recomputation
    of the steps before, and steps that several branches share run once.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_within(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint if a count shows that it holds at most ``max_rows`` rows.

    A larger side is returned unchanged and joins by shuffle.
    """
    return df.hint("broadcast") if df.limit(max_rows + 1).count() <= max_rows else df
