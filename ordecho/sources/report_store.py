"""The dated report store: one ``report_date=YYYY-MM-DD`` partition per day.

Writes replace exactly the partitions of the dates they cover (dynamic
partition overwrite), so reruns after late rows or a crash leave one copy of
the current result and never touch other dates.  A date whose result is empty
is replaced by an empty partition, so stale rows of an earlier run disappear.
Rows are range-partitioned by (report_date, position) and sorted inside each
task, so the files of a partition, in part-number order, hold the rows in
position order.

Long ranges run in chunks; after a chunk's partitions are committed its
dates are appended to ``<store>/_progress`` under the run's id, and a resumed
run skips them.  (Spark ignores ``_``-prefixed folders when it reads the
store.)
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROGRESS = "_progress"
PROGRESS_SCHEMA = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("report_date", T.DateType()),
                                T.StructField("attempt", T.IntegerType())])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def validate_date(year: int, month: int, day: int) -> dt.date:
    """The calendar date, or ValueError for a date that does not exist."""
    return dt.date(int(year), int(month), int(day))


# Writer/reader options per store format; CSV keeps a header line and full
# microsecond timestamps.
FORMATS = {
    "parquet": {},
    "csv": {"header": "true", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
}


def write_dates(df: DataFrame, store: str, dates: Iterable[dt.date], order_col: str = "position",
                presorted: bool = False, fmt: str = "parquet") -> None:
    """Replace the partitions of ``dates`` in ``store`` with the rows of ``df``.

    ``df`` has a ``report_date`` column; rows of other dates are ignored.
    Dates without rows get an empty partition.  ``presorted`` says the rows
    are already range-partitioned by (report_date, ``order_col``), as the
    position operator leaves them, so only the in-task sort is kept.
    ``fmt`` is 'parquet' or 'csv' (with a header line, for spreadsheet users).
    """
    dates = sorted(set(dates))
    if not dates:
        return
    spark = df.sparkSession
    rows = df.where(F.col("report_date").isin(dates))
    ranged = rows if presorted else rows.repartitionByRange("report_date", order_col)
    (ranged.sortWithinPartitions("report_date", order_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**FORMATS[fmt])
     .partitionBy("report_date").format(fmt).save(store))
    present = {r[0] for r in rows.select("report_date").distinct().collect()}
    body = T.StructType([f for f in df.schema.fields if f.name != "report_date"])

    def clear(d: dt.date) -> None:
        (spark.createDataFrame([], body).coalesce(1).write.mode("overwrite").options(**FORMATS[fmt])
         .format(fmt).save(f"{store.rstrip('/')}/report_date={d.isoformat()}"))

    # Each empty date is one small write job; they are independent, so they
    # are submitted together (Spark runs jobs of several driver threads).
    empty = [d for d in dates if d not in present]
    with ThreadPoolExecutor(max_workers=min(8, len(empty) or 1)) as pool:
        list(pool.map(clear, empty))


def read_dates(spark: SparkSession, store: str, schema: T.StructType,
               dates: Iterable[dt.date] | None = None, fmt: str = "parquet") -> DataFrame:
    """Stored rows, optionally of some dates only (partition pruning)."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).options(**FORMATS[fmt]).format(fmt).load(store)
    if dates is not None:
        df = df.where(F.col("report_date").isin(sorted(set(dates))))
    return df.select(*schema.fieldNames())


def _progress(spark: SparkSession, store: str, run_id: str) -> tuple[int, set[dt.date]]:
    """The latest attempt of the run ``run_id`` (0 before the first) and the dates it has committed."""
    path = f"{store.rstrip('/')}/{PROGRESS}"
    if not path_exists(spark, path):
        return 0, set()
    rows = (spark.read.schema(PROGRESS_SCHEMA).parquet(path).where(F.col("run_id") == run_id)
            .select("report_date", F.coalesce("attempt", F.lit(1)).alias("attempt")).distinct().collect())
    latest = max((r["attempt"] for r in rows), default=0)
    return latest, {r["report_date"] for r in rows if r["attempt"] == latest}


def completed_dates(spark: SparkSession, store: str, run_id: str) -> set[dt.date]:
    """Dates that the latest attempt of the run ``run_id`` has committed."""
    return _progress(spark, store, run_id)[1]


def record_dates(spark: SparkSession, store: str, run_id: str, dates: Iterable[dt.date], attempt: int = 1) -> None:
    rows = [(run_id, d, attempt) for d in sorted(set(dates))]
    spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{store.rstrip('/')}/{PROGRESS}")


def run_in_chunks(spark: SparkSession, store: str, dates: list[dt.date], run_id: str,
                  build: Callable[[list[dt.date]], DataFrame], chunk_days: int = 31,
                  presorted: bool = False, fmt: str = "parquet") -> list[dt.date]:
    """Compute and store ``dates`` chunk by chunk; a stopped run goes on where it stopped.

    ``build(chunk)`` returns the rows (with report_date and position) of the
    chunk's dates.  Once all ``dates`` are committed, the next call with the
    same id starts a new attempt and computes them all again, so late data
    gets into the store.  Returns the dates computed in this call.
    """
    attempt, done = _progress(spark, store, run_id)
    todo = [d for d in dates if d not in done]
    if not todo or not attempt:
        attempt, todo = attempt + 1, list(dates)
    for i in range(0, len(todo), chunk_days):
        chunk = todo[i:i + chunk_days]
        write_dates(build(chunk), store, chunk, presorted=presorted, fmt=fmt)
        record_dates(spark, store, run_id, chunk, attempt)
    return todo


def report_label(day: dt.date, kind: str = "sheet") -> str:
    """Display names of a report: 'sheet' gives 2024-02-05, 'day' gives 2024-2-5,
    'month' gives the lower-case month name (february)."""
    if kind == "sheet":
        return day.isoformat()
    if kind == "day":
        return f"{day.year}-{day.month}-{day.day}"
    if kind == "month":
        return day.strftime("%B").lower()
    raise ValueError(f"unknown label kind {kind!r}")


def month_report_dates(year: int, month: int, today: dt.date) -> list[dt.date]:
    """Days of the month, newest first; the current month stops at yesterday.

    On the 1st of the current month there are no dates.  Months after
    ``today`` are not clamped.
    """
    first = validate_date(year, month, 1)
    nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    last = nxt - dt.timedelta(days=1)
    if first <= today <= last:
        last = today - dt.timedelta(days=1)
    if last < first:
        return []
    return [last - dt.timedelta(days=i) for i in range((last - first).days + 1)]
