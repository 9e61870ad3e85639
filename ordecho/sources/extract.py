"""Snapshots of operational tables into the lake.

:func:`jdbc_source` reads a database table in parallel id ranges (one JDBC
query per partition; Spark's range split puts NULL ids and ids outside the
bounds in the first and last partitions, so no row is lost or read twice).
:func:`snapshot` checks the rows against the declared schema -- a missing
column or a different type fails the job before anything is written -- and
replaces the previous Parquet snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordecho.sources.tables import SCHEMAS, conform


def jdbc_source(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                id_column: str = "id", partitions: int = 64,
                bounds: tuple[int, int] | None = None) -> DataFrame:
    """A database table read in ``partitions`` parallel ranges of ``id_column``.

    ``bounds`` (lowest, highest id) default to one small ``min``/``max``
    query against the table.
    """
    props = dict(properties or {})
    if bounds is None:
        row = spark.read.jdbc(url, f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) b",
                              properties=props).first()
        bounds = (int(row["lo"] or 0), int(row["hi"] or 0))
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=id_column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, partitions), properties=props)


def parquet_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table exported as ``<root>/<name>.parquet``, read as it is stored."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def snapshot(source: DataFrame, name: str, dest: str) -> DataFrame:
    """Write ``source`` as the declared table ``name`` to ``dest`` and read it back.

    Every declared column must be present with its declared type (timestamps
    without zone are taken as UTC); the previous snapshot at ``dest`` is
    replaced as a whole.
    """
    conform(source, name, strict=True).write.mode("overwrite").parquet(dest)
    return source.sparkSession.read.schema(SCHEMAS[name]).parquet(dest)
