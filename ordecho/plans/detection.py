"""Duplicate detection: which requests repeat one patient identity and product.

Detection for a report date D runs in two passes.

1. First pass (cheap, over requests only): named requests in the lookback of
   D are grouped by identity K = (lower first, lower last, birth date,
   product).  Each row gets its group's newest time (before the gap filter)
   and its rounded gap to the previous row in the window; rows with a gap
   over the limit are dropped, the rest counted, and groups of two or more
   whose newest row falls on D are kept.
2. Second pass (only for first-pass survivors): the product part of K becomes
   the product *name*, followed for panel products by the ordered test list
   from the change log; groups are recounted and the closing rule reapplied.

Many report dates are computed in one job.  Each request is expanded to the
(at most ``lookback + 1``) report dates whose window contains it and on which
its identity has a request, since only those can close a group; rows that have
no other row of their identity in the window are dropped.  The operators of
:mod:`ordecho.operators.sequence` find the previous row and the totals of a
group, so neither a window nor a join holds a whole identity.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordecho.config import DEFAULT_CONFIG, ReportConfig
from ordecho.functions.names import identity_key, is_named, nonblank
from ordecho.functions.timefn import covered_report_dates, day_start, lookback_filter, rounded_gap_days
from ordecho.operators.sequence import join_group_totals, neighbours_in_group

REQUEST_COLUMNS = ["id", "uuid", "patient_first_name", "patient_last_name", "patient_dob", "product_id",
                   "clinic_id", "created_at", "accession_id", "requisition_number", "barcode", "order_flow"]


def _span(dates: list[dt.date]) -> tuple[dt.date, dt.date, list[dt.date] | None]:
    """First and last date, and the explicit list when the dates have gaps."""
    if not dates:
        raise ValueError("at least one report date is required")
    first, last = min(dates), max(dates)
    contiguous = len(set(dates)) == (last - first).days + 1
    return first, last, None if contiguous else sorted(set(dates))


def named_in_lookback(requests: DataFrame, dates: list[dt.date], cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Named requests inside the lookback of any of ``dates`` (bounds pushed to the scan)."""
    first, last, _ = _span(dates)
    return requests.where(lookback_filter("created_at", first, last, cfg.lookback_days) & is_named())


def window_rows(requests: DataFrame, dates: list[dt.date], cfg: ReportConfig = DEFAULT_CONFIG,
                groups_only: bool = False, carry: list[str] | None = None) -> DataFrame:
    """One row per (report_date, request in that date's lookback).

    Columns: report_date, id, ikey, created_at, diff_date, plus ``carry``.
    diff_date is the rounded gap to the previous row of the identity inside
    the same window, 0 for the window's first row.  With ``groups_only`` only
    rows that can be duplicates stay: their identity has a request on the
    report date and another row in that date's window.
    """
    first, last, explicit = _span(dates)
    days = cfg.lookback_days
    cols = ["id", "created_at", *(carry or [])]
    base = named_in_lookback(requests, dates, cfg).select(*dict.fromkeys(cols), identity_key().alias("ikey"))
    seq = neighbours_in_group(base, "ikey", "created_at", "id", days_ahead=days if groups_only else None)
    covered = covered_report_dates(F.col("created_at"), first, last, days)
    rows = seq.withColumn("report_date", F.explode(F.array_intersect(covered, "days") if groups_only else covered))
    if explicit is not None:
        rows = rows.where(F.col("report_date").isin(explicit))
    prev_in = F.col("prev.ts") > day_start(F.date_sub("report_date", days))
    if groups_only:
        next_in = F.col("next.ts") < day_start(F.date_add("report_date", 1))
        rows = rows.where(prev_in | next_in)
    rows = rows.withColumn(
        "diff_date", F.when(prev_in, rounded_gap_days(F.col("created_at"), F.col("prev.ts"))).otherwise(F.lit(0)))
    return rows.drop("prev", "next", "days")


def recent_named_requests(requests: DataFrame, report_date: dt.date,
                          cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Named requests in the lookback of D with group newest time and gap.

    All request columns plus last_created_date (newest created_at of the
    identity group among the window's rows) and diff_date.
    """
    rows = window_rows(requests, [report_date], cfg, carry=REQUEST_COLUMNS)
    rows = join_group_totals(rows, ["ikey", "report_date"], "created_at",
                             {"last_created_date": (F.max("created_at"), F.max)})
    return rows.select(*REQUEST_COLUMNS, "last_created_date", "diff_date")


def first_pass(requests: DataFrame, dates: list[dt.date], cfg: ReportConfig = DEFAULT_CONFIG,
               carry: list[str] | None = None,
               keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """First-pass duplicates per report date.

    Columns: report_date, id, ikey, created_at, last_created_date, diff_date,
    ct, product_id and ``carry``.  last_created_date is taken before the gap
    filter, ct after it.  ``keep`` (for example a checkpoint) materialises the
    window rows once, since both the group summary and the join back read
    them.
    """
    carry = list(dict.fromkeys(["product_id", *(carry or [])]))
    rows = window_rows(requests, dates, cfg, groups_only=True, carry=carry)
    if keep is not None:
        rows = keep(rows)
    near = F.col("diff_date") <= cfg.max_gap_days
    return join_group_totals(
        rows, ["ikey", "report_date"], "created_at",
        {"last_created_date": (F.max("created_at"), F.max), "ct": (F.count_if(near), F.sum)},
        where=(F.col("ct") > 1) & (F.to_date("last_created_date") == F.col("report_date"))).where(near)


def candidate_duplicates(requests: DataFrame, report_date: dt.date, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-pass duplicates of one report date, with the key parts as stored."""
    names = ["patient_first_name", "patient_last_name", "patient_dob"]
    return first_pass(requests, [report_date], cfg, carry=names).select(
        "id", *names, "product_id", "created_at", "last_created_date", "diff_date", "ct")


def partition_key(slug: str, name: str, tests: str, cfg: ReportConfig = DEFAULT_CONFIG):
    """Second-pass product part: the product name, followed by the test list for panels."""
    return F.when(F.col(slug).isin(list(cfg.panel_slugs)), F.concat(F.col(name), F.col(tests))).otherwise(F.col(name))


def second_pass(first: DataFrame, products: DataFrame, tests: DataFrame,
                cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Refined duplicates per report date.

    ``first`` is :func:`first_pass` output; ``tests`` has order_request_id and
    test_offering_names for the first-pass ids.  Unknown products drop out;
    products sharing a name merge.  Adds product_partition_key, k2,
    last_created_at and sp_ct.
    """
    prods = products.select(F.col("id").alias("product_id"), F.col("slug").alias("_slug"),
                            F.col("name").alias("_pname"))
    t = tests.select(F.col("order_request_id").alias("id"), F.col("test_offering_names").alias("_tests"))
    rows = (first.join(prods, "product_id", "inner").join(t, "id", "left")
            .withColumn("product_partition_key", partition_key("_slug", "_pname", "_tests", cfg))
            .withColumn("k2", F.struct(F.col("ikey.first").alias("first"), F.col("ikey.last").alias("last"),
                                       F.col("ikey.dob").alias("dob"), F.col("product_partition_key").alias("part")))
            .drop("_slug", "_pname", "_tests"))
    return join_group_totals(
        rows, ["k2", "report_date"], "created_at",
        {"last_created_at": (F.max("created_at"), F.max), "sp_ct": (F.count(F.lit(1)), F.sum)},
        where=(F.col("sp_ct") > 1) & (F.to_date("last_created_at") == F.col("report_date")))


def duplicate_groups(refined: DataFrame) -> DataFrame:
    """One summary row per second-pass group and report date."""
    return refined.groupBy("report_date", "k2").agg(
        F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size"),
        F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at"),
        F.array_sort(F.collect_list("id")).alias("member_ids")).withColumn(
        "product_partition_key", F.col("k2.part"))


def rerun_dates(requests: DataFrame, watermark: int, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report dates whose lookback window holds a named request with id > ``watermark``.

    A request at time t lies in the windows of date(t) .. date(t) + lookback,
    one date fewer when t is exactly midnight.  New requests are first counted
    per (day, at midnight) and only those rows are expanded, so the expansion
    is bounded by days x (lookback + 1).
    """
    days = cfg.lookback_days
    new = (requests.where((F.col("id") > F.lit(watermark)) & is_named())
           .select(F.to_date("created_at").alias("_day"),
                   (F.col("created_at") == F.to_date("created_at").cast("timestamp")).alias("_midnight")))
    per_day = new.groupBy("_day", "_midnight").agg(F.count(F.lit(1)).alias("_n"))
    hi = F.date_add("_day", F.when(F.col("_midnight"), days - 1).otherwise(days))
    return (per_day.select(F.explode(F.sequence(F.col("_day"), hi)).alias("report_date"), "_n")
            .groupBy("report_date").agg(F.sum("_n").cast("bigint").alias("new_requests")))


def request_exclusions(requests: DataFrame, products: DataFrame) -> DataFrame:
    """(id, reason) for requests detection can never report.

    Reasons: 'no_first_name', 'no_last_name' (NULL or '', not trimmed) and
    'unknown_product' (product id not in products).
    """
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    rows = requests.select("id", "patient_first_name", "patient_last_name", "product_id").join(
        known, "product_id", "left")
    reasons = F.array(
        F.when(~nonblank("patient_first_name"), F.lit("no_first_name")),
        F.when(~nonblank("patient_last_name"), F.lit("no_last_name")),
        F.when(F.col("_known").isNull(), F.lit("unknown_product")))
    return rows.select("id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
