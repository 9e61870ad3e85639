"""Latest rows per group, keeping ties.

One ranking per group, for groups that stay small, such as the changes of one
request: the input is read and shuffled once, and rows that cannot win are
dropped before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_group_max(df: DataFrame, keys: list[str], *order: str, null_safe: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose ``order`` columns, compared one after the other, are the greatest of their group (ties kept).

    Rows with a NULL among the ``order`` columns never win.  NULL values of
    the key columns named in ``null_safe`` form one group; rows with a NULL in
    another key column belong to none and are dropped.
    """
    needed = [*order, *(k for k in keys if k not in null_safe)]
    best_first = Window.partitionBy(*keys).orderBy(*(F.col(c).desc() for c in order))
    return df.dropna(subset=needed).withColumn("_rank", F.rank().over(best_first)).where("_rank = 1").drop("_rank")
