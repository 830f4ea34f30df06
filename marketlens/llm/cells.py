"""Splitting the members of crowded cells into groups of bounded size that still meet pairwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_groups(members: DataFrame, cell: str, member: str, block: int) -> DataFrame:
    """Repeat the members of each cell over groups of at most about ``2 * block`` rows.

    A cell is dealt by hash into blocks of about ``block`` members, and every two of its blocks form a
    group of their own, so each pair of members of a cell meets in at least one group while no task
    holds a whole crowded cell. Adds ``block`` (the member's own) and the group's ``low`` and ``high``
    blocks; two members of different blocks meet only where ``low < high``, two of one block meet in
    the group ``low = high`` and should be compared only there.
    """
    sizes = members.groupBy(cell).agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("_blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (members.join(sizes, cell)
            .withColumn("block", F.pmod(F.xxhash64(F.lit("block"), member), F.col("_blocks")).cast("int"))
            .withColumn("_other", other)
            .withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
            .drop("_blocks", "_other"))
