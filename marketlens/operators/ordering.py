"""Global positions without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based rank of each row in ``order``, which must be a total order.

    A global ``row_number()`` would pull every row into one task. Instead the rows are range
    partitioned and sorted, the sorted result is checkpointed to the shared checkpoint folder
    (so the partition layout cannot change between the two passes below and survives the loss
    of an executor), each partition is counted, and the running count of earlier partitions,
    one row per partition, is added to each row's index within its partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_row", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    # One row per partition: small by construction, so a single-task window is fine here.
    offsets = sizes.withColumn("_before", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (sorted_rows.join(F.broadcast(offsets.select("_part", "_first", "_before")), "_part")
            .withColumn(name, (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int"))
            .drop("_part", "_row", "_first", "_before"))
