"""Declared schemas of the twelve source tables and a validating reader.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  The reader checks
the stored schema against the declaration (a missing column or a wrong type
fails at once, before any job runs) and projects the declared columns, so
Catalyst prunes everything else at the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordecho.session import prepare_session

L, S, D, TS, B = T.LongType(), T.StringType(), T.DateType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "requests": _schema(
        ("id", L), ("uuid", S), ("patient_first_name", S), ("patient_last_name", S),
        ("patient_dob", D), ("product_id", L), ("clinic_id", L), ("created_at", TS),
        ("accession_id", S), ("requisition_number", S), ("barcode", S), ("order_flow", S)),
    "patches": _schema(
        ("id", L), ("order_request_id", L), ("created_at", TS), ("created_by_id", L),
        ("created_by_endpoint", S), ("data", S)),
    "users": _schema(("id", L), ("email", S), ("is_active", B)),
    "products": _schema(("id", L), ("slug", S), ("name", S)),
    "clinics": _schema(("id", L), ("external_id", S), ("name", S), ("emr_enabled_on", D)),
    "crm_ids": _schema(("object_id", L), ("content_type_id", L), ("crm_id", S)),
    "content_types": _schema(("id", L), ("app_label", S), ("model", S)),
    "clinic_emr_settings": _schema(("clinic_id", L), ("emr_vendor_id", L)),
    "emr_vendors": _schema(("id", L), ("name", S)),
    "lab_orders": _schema(("id", L), ("order_request_uuid", S), ("created_at", TS), ("status", S)),
    "kits": _schema(("id", L), ("order_id", L), ("created_at", TS)),
    "samples": _schema(("id", L), ("orderkit_id", L), ("barcode", S), ("received_at", TS)),
}

# Columns a table must carry for the report; the others are optional extras
# (for example users.is_active) that only some jobs read.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": ("id", "email"),
    "lab_orders": ("id", "order_request_uuid"),
    "kits": ("id", "order_id"),
    "samples": ("orderkit_id",),
}


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, name: str, schema: T.StructType | None = None, strict: bool = False) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and project it.

    Columns of the declaration that are optional for the table and absent from
    ``df`` are added as typed NULLs; any other missing column, or a column of a
    different type, raises :class:`SchemaMismatch`.  With ``strict`` every
    declared column is required.
    """
    schema = schema or SCHEMAS[name]
    present = {f.name: f.dataType for f in df.schema.fields}
    every = [f.name for f in schema.fields]
    required = set(every if strict else REQUIRED_COLUMNS.get(name, every))
    cols = []
    for f in schema.fields:
        if f.name not in present:
            if f.name in required:
                raise SchemaMismatch(f"{name}: missing column {f.name}")
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        got = present[f.name]
        if got != f.dataType and not (
                isinstance(f.dataType, T.TimestampType) and isinstance(got, T.TimestampNTZType)):
            raise SchemaMismatch(f"{name}.{f.name}: expected {f.dataType.simpleString()}, "
                                 f"found {got.simpleString()}")
        cols.append(df[f.name].cast(f.dataType).alias(f.name) if got != f.dataType
                    else df[f.name])
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), name)


class Tables:
    """Lazily read source tables of one data folder.

    Each attribute is read once per ``Tables`` object; the reads are lazy
    DataFrames, so only the columns and rows a plan uses are scanned.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare_session(spark)
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def open_all(self) -> None:
        """Check the schemas of all tables at once, for jobs that read most of them."""
        with ThreadPoolExecutor(len(SCHEMAS)) as pool:
            list(pool.map(lambda name: getattr(self, name), SCHEMAS))

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("requests")

    @cached_property
    def patches(self) -> DataFrame:
        return self.table("patches")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def clinics(self) -> DataFrame:
        return self.table("clinics")

    @cached_property
    def crm_ids(self) -> DataFrame:
        return self.table("crm_ids")

    @cached_property
    def content_types(self) -> DataFrame:
        return self.table("content_types")

    @cached_property
    def clinic_emr_settings(self) -> DataFrame:
        return self.table("clinic_emr_settings")

    @cached_property
    def emr_vendors(self) -> DataFrame:
        return self.table("emr_vendors")

    @cached_property
    def lab_orders(self) -> DataFrame:
        return self.table("lab_orders")

    @cached_property
    def kits(self) -> DataFrame:
        return self.table("kits")

    @cached_property
    def samples(self) -> DataFrame:
        return self.table("samples")


class FrameTables(Tables):
    """``Tables`` over DataFrames already in hand (tests, streams, extracts)."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        super().__init__(spark, "")
        self._frames = frames

    def table(self, name: str) -> DataFrame:
        return conform(self._frames[name], name)
