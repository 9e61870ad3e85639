"""Dense 1-based positions in a sort order, computed without a single task.

``row_number()`` over a window with no partition key (or one key per report
date) pulls the whole ordered result into one task.  Instead the rows are
range-partitioned and sorted by (group, order); every task numbers its own
slice, and a small table with one row per (partition, group) supplies each
slice's offset.  That table has at most ``partitions + groups`` rows, so it is
broadcast.  The ranged rows are checkpointed to the shared checkpoint folder
first, which fixes the slices (both passes see the same rows) and cuts the
lineage of the report plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordecho.session import checkpointed

_LOCAL_ROW_MASK = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in the low 33 bits


def add_position(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "position",
                 partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based place of each row in ``order`` within its group.

    Rows that tie on every ``order`` expression take adjacent positions in an
    unspecified order.
    """
    keys = [F.col(c) for c in group_cols] + list(order)
    ranged = (df.repartitionByRange(partitions, *keys) if partitions
              else df.repartitionByRange(*keys)).sortWithinPartitions(*keys)
    fixed = checkpointed(ranged)
    tagged = fixed.withColumns({
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_ROW_MASK)),
    })
    slices = tagged.groupBy("_slice", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # Bounded by (number of partitions + number of groups) rows: safe to broadcast.
    out = tagged.join(F.broadcast(slices), ["_slice", *group_cols])
    return out.withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int")).drop(
        "_slice", "_row", "_first", "_offset")
