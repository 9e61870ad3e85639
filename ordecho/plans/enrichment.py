"""Enrichment lookups around reported requests: clinics, CRM ids, vendors,
barcode volume and the order -> kit -> sample chain.

Every lookup aggregates before it joins: the CRM ids and vendors of a clinic,
the distinct barcodes of a clinic and date, and the chain size of an order are
reduced to one row per key first, so a busy clinic or a large order never
multiplies rows through a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordecho.config import DEFAULT_CONFIG, ReportConfig
from ordecho.functions.timefn import dates_covering_day
from ordecho.operators.strings import distinct_join
from ordecho.plans.detection import _span, named_in_lookback
from ordecho.session import stored


def typed_links(crm_ids: DataFrame, content_types: DataFrame, app_label: str, model: str) -> DataFrame:
    """crm_ids rows whose content type is (app_label, model), compared exactly."""
    types = content_types.where((F.col("app_label") == app_label) & (F.col("model") == model)).select(
        F.col("id").alias("content_type_id"))
    return crm_ids.join(types, "content_type_id", "left_semi")


def object_crm_ids(crm_ids: DataFrame, content_types: DataFrame, app_label: str, model: str) -> DataFrame:
    """Distinct CRM ids (',' joined, code-point order) and link count per object."""
    return typed_links(crm_ids, content_types, app_label, model).groupBy("object_id").agg(
        distinct_join("crm_id").alias("crm_ids"), F.count(F.lit(1)).alias("links"))


def clinic_crm_ids(clinic_ids: DataFrame, clinics: DataFrame, crm_ids: DataFrame, content_types: DataFrame,
                   cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct CRM ids of the given clinics that exist in ``clinics``.

    ``clinic_ids`` has a column clinic_id.  Clinics without a typed link have
    no row; clinics whose links all have NULL ids get NULL.
    """
    app, model = cfg.clinic_content_type
    ids = (clinic_ids.select("clinic_id").where(F.col("clinic_id").isNotNull())
           .join(clinics.select(F.col("id").alias("clinic_id")), "clinic_id", "left_semi"))
    links = typed_links(crm_ids, content_types, app, model).select(
        F.col("object_id").alias("clinic_id"), "crm_id").join(ids, "clinic_id", "left_semi")
    return links.groupBy("clinic_id").agg(distinct_join("crm_id").alias("crm_ids"))


def clinic_vendors(clinic_ids: DataFrame | None, settings: DataFrame, vendors: DataFrame) -> DataFrame:
    """Distinct medical-record vendor names per clinic (',' joined, code-point order).

    Vendor ids missing from ``vendors`` drop out; clinics with no linked
    vendor have no row.  ``clinic_ids`` (column clinic_id) restricts the
    clinics; None keeps all.
    """
    links = settings.join(vendors.select(F.col("id").alias("emr_vendor_id"), F.col("name").alias("vendor")),
                          "emr_vendor_id", "inner")
    if clinic_ids is not None:
        links = links.join(clinic_ids.select("clinic_id").where(F.col("clinic_id").isNotNull()),
                           "clinic_id", "left_semi")
    return links.groupBy("clinic_id").agg(distinct_join("vendor").alias("vendors"))


def clinic_directory(clinics: DataFrame, crm_ids: DataFrame, content_types: DataFrame, settings: DataFrame,
                     vendors: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every clinic with its CRM ids and vendor names (NULL when none)."""
    app, model = cfg.clinic_content_type
    crm = typed_links(crm_ids, content_types, app, model).groupBy(F.col("object_id").alias("id")).agg(
        distinct_join("crm_id").alias("crm_ids"))
    vend = clinic_vendors(None, settings, vendors).withColumnRenamed("clinic_id", "id")
    return (clinics.join(crm, "id", "left").join(vend, "id", "left")
            .select("id", "external_id", "name", "emr_enabled_on", "crm_ids", "vendors"))


def daily_barcode_volume(requests: DataFrame, dates: list[dt.date], cfg: ReportConfig = DEFAULT_CONFIG,
                         clinics: DataFrame | None = None, approximate: bool = False,
                         sketch_lg_k: int = 14) -> DataFrame:
    """Distinct barcodes (NULL counted as one) and named requests per (date, clinic).

    Counts cover the named requests in each report date's lookback window.
    Requests are first reduced to the number of barcodes per (clinic, day, at
    midnight, day on which the barcodes come again) -- or, with
    ``approximate``, to one HLL sketch per (clinic, day, at midnight) -- and
    only those rows are expanded to the dates whose window covers them, so no
    barcode is repeated per date.  ``clinics`` (column clinic_id) restricts
    the clinics, after that reduction.
    """
    first, last, explicit = _span(dates)
    days = cfg.lookback_days
    base = (named_in_lookback(requests, dates, cfg).where(F.col("clinic_id").isNotNull())
            .select("clinic_id", "barcode", "created_at")
            .withColumn("_day", F.to_date("created_at"))
            .withColumn("_midnight", F.col("created_at") == F.col("_day").cast("timestamp")))
    covered = dates_covering_day(F.col("_day"), F.col("_midnight"), first, last, days)
    if approximate:
        pre = base.groupBy("clinic_id", "_day", "_midnight").agg(
            F.hll_sketch_agg("barcode", sketch_lg_k).alias("_sketch"),
            F.max(F.col("barcode").isNull().cast("int")).alias("_has_null"),
            F.count(F.lit(1)).alias("_rows"))
        if clinics is not None:
            pre = pre.join(clinics.select("clinic_id"), "clinic_id", "left_semi")
        spread = pre.withColumn("report_date", F.explode(covered))
        if explicit is not None:
            spread = spread.where(F.col("report_date").isin(explicit))
        return spread.groupBy("report_date", "clinic_id").agg(
            (F.hll_sketch_estimate(F.hll_union_agg("_sketch", True)) + F.max("_has_null")).cast("bigint")
            .alias("approx_barcode_volume"),
            F.sum("_rows").cast("bigint").alias("named_requests"))
    pre = base.groupBy("clinic_id", "barcode", "_day", "_midnight").agg(F.count(F.lit(1)).alias("_rows"))
    # A barcode counts for the dates from one of its days until the next one takes over.
    later = Window.partitionBy("clinic_id", "barcode").orderBy("_day", F.col("_midnight").desc())
    next_day = F.lead("_day").over(later)
    spans = (pre.withColumn("_next", next_day).withColumn("_next", F.when(F.col("_next") <= F.date_add("_day", days), F.col("_next")))
             .groupBy("clinic_id", "_day", "_midnight", "_next")
             .agg(F.count(F.lit(1)).alias("_barcodes"), F.sum("_rows").alias("_rows"))
             .repartition("clinic_id"))  # so that the rows per date are added up where they are made
    if clinics is not None:
        spans = spans.join(clinics.select("clinic_id"), "clinic_id", "left_semi")
    spread = spans.withColumn("report_date", F.explode(covered))
    if explicit is not None:
        spread = spread.where(F.col("report_date").isin(explicit))
    counted = F.col("_next").isNull() | (F.col("report_date") < F.col("_next"))
    return spread.groupBy("report_date", "clinic_id").agg(
        F.sum(F.when(counted, F.col("_barcodes")).otherwise(0)).cast("bigint").alias("barcode_volume"),
        F.sum("_rows").cast("bigint").alias("named_requests"))


def order_chains(lab_orders: DataFrame, kits: DataFrame, samples: DataFrame,
                 uuids: DataFrame | None = None) -> DataFrame:
    """Per request uuid with orders: order count and order -> kit -> sample rows.

    An order contributes one row per kit (one if it has none) and a kit one
    row per sample (one if it has none).  ``uuids`` (column uuid) restricts
    the orders before anything else is read.
    """
    orders = lab_orders.select("id", F.col("order_request_uuid").alias("uuid"))
    if uuids is not None:
        orders = orders.join(uuids.select("uuid"), "uuid", "left_semi")
    kit_rows = kits.select(F.col("id").alias("kit_id"), "order_id").where(F.col("order_id").isNotNull())
    used = samples.select(F.col("orderkit_id").alias("kit_id")).where(F.col("kit_id").isNotNull())
    if uuids is not None:
        # Without a restriction nearly every kit and sample belongs to an order, so these joins would remove nothing.
        kit_rows = kit_rows.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        used = used.join(kit_rows.select("kit_id"), "kit_id", "left_semi")
    per_kit_samples = used.groupBy("kit_id").agg(F.count(F.lit(1)).alias("_samples"))
    per_order = (kit_rows.join(per_kit_samples, "kit_id", "left")
                 .groupBy("order_id").agg(F.sum(F.coalesce("_samples", F.lit(1))).alias("_kit_rows")))
    return (orders.join(per_order, orders["id"] == per_order["order_id"], "left")
            .groupBy("uuid").agg(F.count(F.lit(1)).alias("orders"),
                                 F.sum(F.coalesce("_kit_rows", F.lit(1))).cast("bigint").alias("sample_count")))


def request_conversion(requests: DataFrame, lab_orders: DataFrame, kits: DataFrame, samples: DataFrame) -> DataFrame:
    """Per request: converted, number of orders and order-chain rows (NULL without orders)."""
    chains = order_chains(lab_orders, kits, samples)
    return requests.select("id", "uuid").join(chains, "uuid", "left").select(
        "id", (F.coalesce("orders", F.lit(0)) > 0).alias("converted"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.col("sample_count").alias("sample_chain_rows"))


def redundant_orders(groups: DataFrame, requests: DataFrame, lab_orders: DataFrame, kits: DataFrame,
                     samples: DataFrame) -> DataFrame:
    """Lab orders placed after another member of the request's duplicate group had one.

    ``groups`` has a row (report_date, k2, id) per member of every duplicate
    group.  A request is measured by the earliest order of the other members
    over all its groups, so each redundant order is listed once, with the kits
    and samples it used.
    """
    members = requests.join(groups.select("id").distinct(), "id", "left_semi").select("id", "uuid", "product_id", "clinic_id")
    placed = stored(lab_orders.select(F.struct(F.col("created_at").alias("at"), F.col("id").alias("order")).alias("placed"),
                                      F.col("order_request_uuid").alias("uuid")).join(members, "uuid"), "group-orders")
    earliest = placed.groupBy("id").agg(F.min("placed").alias("placed"))
    ordering = stored(groups.select("report_date", "k2", "id").join(earliest, "id"), "ordering-members")
    group, first = ["report_date", "k2"], F.min(F.struct("placed", "id"))
    # All members but the one with the first order compare with it, and that one with the next member's.
    leads = stored(ordering.groupBy(group).agg(first.alias("lead")), "first-orders")
    led = ordering.join(leads, group)
    behind = led.where("id != lead.id")
    ahead = behind.groupBy(group).agg(F.min("placed").alias("other")).join(leads, group).select(F.col("lead.id").alias("id"), "other")
    others = (behind.select("id", F.col("lead.placed").alias("other")).unionByName(ahead)
              .groupBy("id").agg(F.min("other").alias("other")))
    redundant = stored(placed.join(others, "id").where(F.col("other") < F.col("placed")).select(
        F.col("placed.order").alias("lab_order_id"), F.col("id").alias("order_request_id"), "product_id", "clinic_id",
        F.col("placed.at").alias("ordered_at"), F.col("other.order").alias("earliest_order_id")), "redundant-orders")
    used = kits.select("id", F.col("order_id").alias("lab_order_id")).join(
        redundant.select("lab_order_id"), "lab_order_id", "left_semi")
    taken = (samples.select(F.col("orderkit_id").alias("id")).join(used, "id", "left_semi")
             .groupBy("id").agg(F.count("*").alias("samples")))
    counts = used.join(taken, "id", "left").groupBy("lab_order_id").agg(
        F.count("*").alias("kits"), F.sum("samples").alias("samples"))
    return redundant.join(counts, "lab_order_id", "left").fillna(0, ["kits", "samples"])
