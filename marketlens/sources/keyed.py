"""Keyed tables as plain Parquet folders, one subfolder per partition.

An upsert merges the incoming rows with the stored rows of the partitions they touch, checkpoints the result
and lets Spark replace just those partitions. Partitions are replaced one after the other, so a reader at that
moment can see new rows of one and old rows of another; each table holds every key once at any time. One job
writes a table at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from marketlens.session import ensure_checkpoint_dir

PARTITION = "_p"
PartitionOf = Callable[[DataFrame], Column]


def unpartitioned(rows: DataFrame) -> Column:
    """All rows in one partition, for tables that stay small."""
    return F.lit("all")


class KeyedTables:
    """The tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _stored(self, name: str, schema: StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(StructType([*schema.fields]).add(PARTITION, StringType())).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read(self, name: str, schema: StructType, partitions: list[str] | None = None) -> DataFrame:
        """The rows of a table, or of the listed partitions only; none if it was never written."""
        rows = self._stored(name, schema)
        if rows is None:
            return self.spark.createDataFrame([], schema)
        return (rows if partitions is None else rows.where(F.col(PARTITION).isin(partitions))).drop(PARTITION)

    def upsert(self, name: str, updates: DataFrame, schema: StructType, merge: Callable[[DataFrame, DataFrame], DataFrame],
               partition_of: PartitionOf = unpartitioned) -> list[str]:
        """Replace the partitions that ``updates`` touch by ``merge(stored rows, updates)``; returns those partitions.

        ``partition_of`` gives the name of each row's partition and must depend on the key only. The updates are
        read twice, so callers cache or checkpoint costly ones.
        """
        # Partition keys only: days, years or hash buckets.
        touched = sorted(row[0] for row in updates.select(partition_of(updates).alias(PARTITION)).distinct().collect())
        if touched or self._stored(name, schema) is None:
            self.replace_partitions(name, merge(self.read(name, schema, touched), updates).select(*schema.fieldNames()), partition_of)
        return touched

    def replace_partitions(self, name: str, rows: DataFrame, partition_of: PartitionOf = unpartitioned) -> None:
        """Make ``rows`` the whole contents of the partitions they belong to; other partitions stay."""
        self._write(name, rows, partition_of, "dynamic")

    def replace(self, name: str, rows: DataFrame, partition_of: PartitionOf = unpartitioned) -> None:
        """Make ``rows`` the whole table."""
        self._write(name, rows, partition_of, "static")

    def _write(self, name: str, rows: DataFrame, partition_of: PartitionOf, mode: str) -> None:
        ensure_checkpoint_dir(self.spark)
        # The rows may come from the very files that are replaced, so they are written elsewhere first.
        safe = rows.checkpoint()
        (safe.withColumn(PARTITION, partition_of(safe)).hint("rebalance", PARTITION)
         .write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(PARTITION).parquet(f"{self.root}/{name}"))

    def write_partition(self, name: str, rows: DataFrame, partition: str) -> None:
        """Make ``rows``, which must not come from this table, the contents of one partition."""
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/{PARTITION}={partition}")

    def write_partitions(self, name: str, rows: DataFrame, partition_of: PartitionOf) -> None:
        """``write_partition`` for many small partitions in one job. Each is put in place whole, or not at all."""
        (rows.withColumn(PARTITION, partition_of(rows)).repartition(self.spark.sparkContext.defaultParallelism, PARTITION)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(f"{self.root}/{name}"))

    def read_partition(self, name: str, schema: StructType, partition: str) -> DataFrame:
        """One partition, found without listing the others."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/{PARTITION}={partition}")
