"""Data-quality checks on the links the report follows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordecho.sources.tables import Tables


def dangling(rows: DataFrame, column: str, target: DataFrame, target_column: str, check: str) -> DataFrame:
    """One row (check, bad_rows): rows whose non-NULL ``column`` matches no target key."""
    keys = target.select(F.col(target_column).alias(column)).distinct()
    bad = rows.select(column).where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return bad.agg(F.count(F.lit(1)).alias("bad_rows")).select(F.lit(check).alias("check"), "bad_rows")


def reference_integrity(t: Tables) -> DataFrame:
    """Count of unresolved references per link; every check has a row."""
    checks = [
        dangling(t.patches, "order_request_id", t.requests, "id", "patch_without_request"),
        dangling(t.patches, "created_by_id", t.users, "id", "patch_author_missing"),
        dangling(t.requests, "product_id", t.products, "id", "request_product_missing"),
        dangling(t.requests, "clinic_id", t.clinics, "id", "request_clinic_missing"),
        dangling(t.clinic_emr_settings, "emr_vendor_id", t.emr_vendors, "id", "setting_vendor_missing"),
        dangling(t.lab_orders, "order_request_uuid", t.requests, "uuid", "order_without_request"),
        dangling(t.kits, "order_id", t.lab_orders, "id", "kit_order_missing"),
        dangling(t.samples, "orderkit_id", t.kits, "id", "sample_kit_missing"),
    ]
    return reduce(DataFrame.unionByName, checks)
