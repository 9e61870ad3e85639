"""A Parquet table kept current by key, in hash buckets, that a crash cannot damage.

Each bucket has two slots.  A merge reads a bucket from its current slot and
writes the new rows to the other one, so the rows in use are never touched.
Then the table switches to the new slots in one step.  A stop before that
leaves the table as it was, and the replayed micro-batch merges again.

Merges given to :func:`upsert` must be idempotent (merging a batch twice gives
the same rows) and keep every key.  A reader may go on while one merge is
committed; a second one can replace the files that it reads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordecho.session import stored_briefly
from ordecho.sources.report_store import path_exists

BUCKET, SLOT = "_bucket", "_slot"
SWITCH_SCHEMA = "version bigint, bucket int, slot int, turn int"


def bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _current(spark: SparkSession, store: str) -> tuple[int, dict[int, int]]:
    """The table's version and the slot in use of every bucket that has rows."""
    if not path_exists(spark, f"{store}/switch"):
        return 0, {}
    # Two versions at most, with one row per bucket.
    rows = spark.read.schema(SWITCH_SCHEMA).parquet(f"{store}/switch").collect()
    version = max((row.version for row in rows), default=0)
    return version, {row.bucket: row.slot for row in rows if row.version == version}


def _switch(spark: SparkSession, store: str, version: int, slots: dict[int, int]) -> None:
    """Make ``slots`` current; the version before stays readable until this one is complete."""
    rows = [(version, bucket, slot, version % 2) for bucket, slot in slots.items()]
    _replace(spark.createDataFrame(rows, SWITCH_SCHEMA).coalesce(1), f"{store}/switch", "turn")


def _replace(rows: DataFrame, folder: str, *parts: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(folder)


def _rows(spark: SparkSession, store: str, slots: dict[int, int]) -> DataFrame:
    """The rows of the given buckets, each read from its slot only."""
    wanted = F.lit(False)
    for slot in sorted(set(slots.values())):
        wanted |= (F.col(SLOT) == slot) & F.col(BUCKET).isin([b for b, s in slots.items() if s == slot])
    return spark.read.parquet(f"{store}/rows").where(wanted).drop(SLOT, BUCKET)


def read(spark: SparkSession, store: str) -> DataFrame | None:
    """All rows of the store, or None before the first write."""
    _, slots = _current(spark, store)
    return _rows(spark, store, slots) if slots else None


def upsert(updates: DataFrame, store: str, keys: list[str], buckets: int,
           merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
    """Merge ``updates`` into ``store``: ``merge(old_rows_of_touched_buckets, updates)``.

    ``merge`` returns the complete new content of the touched buckets.
    """
    spark = updates.sparkSession
    with stored_briefly(updates, "updates") as fixed:
        touched = [row[0] for row in fixed.select(bucket_of(keys, buckets)).distinct().collect()]
        if not touched:
            return
        version, slots = _current(spark, store)
        old = {bucket: slots[bucket] for bucket in touched if bucket in slots}
        new = {bucket: 1 - slots.get(bucket, 1) for bucket in touched}
        merged = merge(_rows(spark, store, old) if old else None, fixed).withColumn(BUCKET, bucket_of(keys, buckets))
        second = F.col(BUCKET).isin([bucket for bucket, slot in new.items() if slot])
        _replace(merged.withColumn(SLOT, second.cast("int")), f"{store}/rows", SLOT, BUCKET)
        _switch(spark, store, version + 1, slots | new)
