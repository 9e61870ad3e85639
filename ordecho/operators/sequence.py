"""Neighbours and running positions of rows inside an ordered group.

A plain ``lag(...).over(Window.partitionBy(key))`` sends every row of a key to
one task, so one hot identity (a placeholder patient, say) becomes one huge
window partition.  These operators split each key's sequence into time
buckets (hours by default): the ordered window runs per (key, bucket), and only
one summary row per (key, bucket) crosses buckets, in a window whose size is
bounded by the number of distinct hours rather than by the data volume.  What
the summaries say returns to the rows by (key, bucket) as well, so the join
that brings it back spreads a hot key over its hours.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_bucket(ts: str) -> Column:
    """The UTC hour of ``ts``: the default bucket, monotone in time order; NULL times come first."""
    return F.coalesce(F.date_trunc("hour", F.col(ts)), F.lit("0001-01-01").cast("timestamp"))


def neighbours_in_group(df: DataFrame, key: str, ts: str, tiebreak: str,
                        bucket: Column | None = None, index: bool = False, size: str | None = None,
                        days_ahead: int | None = None) -> DataFrame:
    """Add ``prev`` and ``next`` structs (ts, tiebreak) of each row's neighbours.

    Rows of one ``key`` are ordered by (ts, tiebreak); ``bucket`` must be
    monotone in that order (default: the UTC hour of ``ts``).  ``prev`` is
    NULL for a key's first row and ``next`` for its last.  With ``index`` the
    1-based place of the row in its key is added as ``seq_index``, and with
    ``size`` a column of that name with the key's number of rows.  With
    ``days_ahead`` (for hour buckets) the column ``days`` lists the dates, from
    the row's own to that many days later, on which the key has rows.
    """
    bucket = hour_bucket(ts) if bucket is None else bucket
    point = F.struct(F.col(ts).alias("ts"), F.col(tiebreak).alias("id"))
    rows = df.withColumn("_bucket", bucket).withColumn("_point", point)
    w = Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)
    local = {"_lprev": F.lag("_point").over(w), "_lnext": F.lead("_point").over(w)}
    if index:
        local["_lidx"] = F.row_number().over(w)
    rows = rows.withColumns(local)

    # One row per (key, bucket): its first and last point and size.
    summary = rows.groupBy(key, "_bucket").agg(
        F.min("_point").alias("_head"), F.max("_point").alias("_tail"), F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    carry = {"_cprev": F.lag("_tail").over(wb), "_cnext": F.lead("_head").over(wb)}
    if index:
        carry["_base"] = F.coalesce(
            F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if size:
        carry[size] = F.sum("_n").over(Window.partitionBy(key))
    if days_ahead is not None:
        day = F.to_date("_bucket")
        carry["days"] = F.collect_set(day).over(
            Window.partitionBy(key).orderBy(F.unix_date(day)).rangeBetween(0, days_ahead))
    summary = summary.withColumns(carry).drop("_head", "_tail", "_n")

    out = rows.join(summary, [key, "_bucket"], "left").withColumns({
        "prev": F.coalesce("_lprev", "_cprev"),
        "next": F.coalesce("_lnext", "_cnext"),
    })
    if index:
        out = out.withColumn("seq_index", (F.col("_base") + F.col("_lidx")).cast("bigint"))
    return out.drop("_bucket", "_point", "_lprev", "_lnext", "_cprev", "_cnext", "_lidx", "_base")


def join_group_totals(df: DataFrame, keys: list[str], ts: str,
                      totals: dict[str, tuple[Column, Callable[[str], Column]]],
                      where: Column | None = None) -> DataFrame:
    """Add totals over each group of ``keys`` to its rows; only groups that pass ``where`` stay.

    ``totals`` maps a column's name to its aggregate over the rows of an hour
    and to the function that merges these, such as
    ``{"rows": (F.count("*"), F.sum)}``.
    """
    rows = df.withColumn("_bucket", hour_bucket(ts))
    group = Window.partitionBy(*keys)
    summary = (rows.groupBy(*keys, "_bucket").agg(*(part.alias(name) for name, (part, _) in totals.items()))
               .withColumns({name: merge(name).over(group) for name, (_, merge) in totals.items()}))
    if where is not None:
        summary = summary.where(where)
    return rows.join(summary, [*keys, "_bucket"]).drop("_bucket")


def running_last_marked(df: DataFrame, key: str, ts: str, tiebreak: str, marked: Column,
                        carried: Column, out: str, bucket: Column | None = None) -> DataFrame:
    """For each row, ``carried`` of the latest marked row at or before it in its key.

    ``carried`` must be a struct whose first field grows with the order (for
    example the row's sequence index), so the maximum is the latest.  Split by
    time buckets like :func:`neighbours_in_group`.
    """
    bucket = hour_bucket(ts) if bucket is None else bucket
    rows = df.withColumn("_bucket", bucket).withColumn("_mark", F.when(marked, carried))
    w = (Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_lmark", F.max("_mark").over(w))
    summary = rows.groupBy(key, "_bucket").agg(F.max("_mark").alias("_bmark"))
    wb = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_cmark", F.max("_bmark").over(wb)).drop("_bmark")
    return (rows.join(summary, [key, "_bucket"], "left")
            .withColumn(out, F.coalesce("_lmark", "_cmark"))
            .drop("_bucket", "_mark", "_lmark", "_cmark"))


def running_total(df: DataFrame, key: str, ts: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over a key's rows up to and including the row's time.

    Split by hours like :func:`neighbours_in_group`; rows at the same time
    count for each other.
    """
    rows = df.withColumn("_bucket", hour_bucket(ts))
    summary = rows.groupBy(key, "_bucket").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(key, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    here = Window.partitionBy(key, "_bucket").orderBy(ts)
    return (rows.withColumn("_here", F.sum(value).over(here)).join(summary, [key, "_bucket"])
            .withColumn(out, F.col("_before") + F.col("_here")).drop("_bucket", "_before", "_here"))
