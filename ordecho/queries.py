"""Ready-to-run jobs over a data folder: ``job(spark, root, **parameters)``.

Each function reads the source tables of ``root`` (one Parquet dataset per
table) with their declared schemas and returns the job's result as a lazy
DataFrame; jobs that store results (the dated report, snapshots, the
quarantine) write under ``output`` when given, else under a fresh folder in
the session's checkpoint folder, and return what they stored, read back.
Defaults are the report's usual parameters: report date 2024-02-15, a 30-day
lookback and gap limit, the panel product ``drug_response_panel`` and the
kit-transfer endpoint ``/sales/transfer-kits/``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordecho.config import DEFAULT_CONFIG, ReportConfig
from ordecho.functions.names import is_named
from ordecho.functions.timefn import date_range, day_bounds
from ordecho.plans import changelog as CL
from ordecho.plans import clinics as CN
from ordecho.plans import detection as DET
from ordecho.plans import drivers as DR
from ordecho.plans import enrichment as EN
from ordecho.plans import identity as ID
from ordecho.plans import matching as MA
from ordecho.plans import patients as PA
from ordecho.plans import quality as QU
from ordecho.plans import report as RP
from ordecho.session import scratch_dir
from ordecho.sources import extract as EX
from ordecho.sources import report_store as RS
from ordecho.sources.tables import Tables

REPORT_DATE = dt.date(2024, 2, 15)
FIRST_RUN = dt.datetime(2024, 2, 16, tzinfo=dt.timezone.utc)
MONTH_FIRST, MONTH_LAST = dt.date(2024, 2, 1), dt.date(2024, 2, 29)
HISTORY_FIRST, HISTORY_LAST = dt.date(2023, 11, 1), dt.date(2024, 2, 29)


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _dates(first: dt.date, last: dt.date) -> list[dt.date]:
    dates = date_range(first, last)
    if not dates:
        raise ValueError(f"empty date range {first} .. {last}")
    return dates


# --- detection ---------------------------------------------------------------

def recent_named_requests(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                          cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Named requests in D's lookback with group newest time and rounded gap."""
    return DET.recent_named_requests(_tables(spark, root).requests, report_date, cfg)


def candidate_duplicates(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                         cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-pass duplicates of D."""
    return DET.candidate_duplicates(_tables(spark, root).requests, report_date, cfg)


def _detection(spark: SparkSession, root: str, dates: list[dt.date], cfg: ReportConfig) -> RP.Detection:
    return RP.Detection(_tables(spark, root), dates, cfg)


def refined_duplicates(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                       cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Second-pass duplicates of D."""
    d = _detection(spark, root, [report_date], cfg)
    return d.refined.select("id", "product_id", "product_partition_key", "created_at", "last_created_at", "sp_ct")


def duplicate_groups(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                     cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per second-pass group reported for D."""
    d = _detection(spark, root, [report_date], cfg)
    return DET.duplicate_groups(d.refined).select(
        "group_id", "group_size", "first_created_at", "last_created_at", "product_partition_key", "member_ids")


def duplicate_history(spark: SparkSession, root: str, first: dt.date = HISTORY_FIRST,
                      last: dt.date = HISTORY_LAST, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """(report_date, id) of every refined duplicate of every date in the range."""
    d = _detection(spark, root, _dates(first, last), cfg)
    return d.refined.select("report_date", "id")


def daily_duplicate_counts(spark: SparkSession, root: str, first: dt.date = MONTH_FIRST,
                           last: dt.date = MONTH_LAST, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per report date and product: duplicate requests, groups and converted requests."""
    t = _tables(spark, root)
    d = RP.Detection(t, _dates(first, last), cfg)
    refined = d.refined.select("report_date", "id", "product_id", "k2")
    ids = refined.select("id").distinct()
    conv = EN.request_conversion(t.requests.join(ids, "id", "left_semi"), t.lab_orders, t.kits, t.samples)
    return (refined.join(conv.select("id", "converted"), "id", "left")
            .groupBy("report_date", "product_id").agg(
                F.count_distinct("id").alias("duplicate_requests"),
                F.count_distinct("k2").alias("duplicate_groups"),
                F.count_distinct(F.when(F.col("converted"), F.col("id"))).alias("converted_requests")))


def _reported_named(spark: SparkSession, root: str, first: dt.date, last: dt.date,
                    cfg: ReportConfig) -> DataFrame:
    """Named requests created in [first, last], with ``_rep`` set when reported in that range."""
    t = _tables(spark, root)
    reported = RP.Detection(t, _dates(first, last), cfg).refined.select("id").distinct()
    lo, hi = day_bounds(first, last)
    named = (t.requests.where((F.col("created_at") >= lo) & (F.col("created_at") < hi) & is_named())
             .select("id", "clinic_id", "created_at", "product_id", "order_flow"))
    return named.join(reported.withColumn("_rep", F.lit(1)), "id", "left")


def clinic_duplicate_rates(spark: SparkSession, root: str, first: dt.date = MONTH_FIRST,
                           last: dt.date = MONTH_LAST, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per clinic: named requests created in the period and the share reported in it."""
    flagged = _reported_named(spark, root, first, last, cfg).where(F.col("clinic_id").isNotNull())
    return flagged.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("named_requests"), F.count("_rep").alias("reported_requests")).withColumn(
        "duplicate_rate", F.col("reported_requests").cast("double") / F.col("named_requests"))


def clinic_duplicate_trend(spark: SparkSession, root: str, first: dt.date = MONTH_FIRST,
                           last: dt.date = MONTH_LAST, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per clinic and week (Monday start, UTC): named requests created and the share reported.

    A request counts as reported when it is a refined duplicate on some report
    date of [first, last], as in clinic_duplicate_rates; weeks are clipped to
    the range.
    """
    flagged = _reported_named(spark, root, first, last, cfg).where(F.col("clinic_id").isNotNull()).withColumn(
        "week_start", F.to_date(F.date_trunc("week", "created_at")))
    return flagged.groupBy("clinic_id", "week_start").agg(
        F.count(F.lit(1)).alias("named_requests"), F.count("_rep").alias("reported_requests")).withColumn(
        "duplicate_rate", F.col("reported_requests").cast("double") / F.col("named_requests"))


def clinic_rate_changes(spark: SparkSession, root: str, first: dt.date = HISTORY_FIRST,
                        last: dt.date = HISTORY_LAST, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Runs of weeks between which a clinic's duplicate rate shifts."""
    return CN.rate_changes(clinic_duplicate_trend(spark, root, first, last, cfg))


def duplicate_drivers(spark: SparkSession, root: str, first: dt.date = MONTH_FIRST,
                      last: dt.date = MONTH_LAST, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which products, order flows, record vendors and authors, alone or combined, go with many duplicates."""
    flagged = DR.with_attributes(_reported_named(spark, root, first, last, cfg), _tables(spark, root))
    return DR.rates_by_attributes(flagged, DR.ATTRIBUTES, "_rep")


def rerun_dates(spark: SparkSession, root: str, watermark: int | None = None,
                cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report dates whose lookback holds a named request with id above the watermark."""
    t = _tables(spark, root)
    if watermark is None:
        watermark = default_watermark(t.requests, MONTH_FIRST)
    return DET.rerun_dates(t.requests, watermark, cfg)


def rerun_changed_dates(spark: SparkSession, root: str, output: str, watermark_path: str,
                        first: dt.date | None = None, last: dt.date | None = None,
                        cfg: ReportConfig = DEFAULT_CONFIG) -> list[dt.date]:
    """Rerun the stored daily reports that new or late requests affect, then advance the watermark.

    With ``first`` or ``last``, affected dates outside the range wait for a later call.

    The first run starts from the requests created before ``MONTH_FIRST``
    as already processed.
    """
    t = _tables(spark, root)
    initial = default_watermark(t.requests, MONTH_FIRST)
    return RP.catch_up(t, output, watermark_path, first, last, cfg, initial_watermark=initial)


def default_watermark(requests: DataFrame, before: dt.date) -> int:
    """Largest id among requests created before ``before`` (-1 when none)."""
    lo, _ = day_bounds(before, before)
    got = requests.where(F.col("created_at") < lo).agg(F.max("id")).first()[0]
    return -1 if got is None else int(got)


# --- change log ----------------------------------------------------------------

def patch_summary(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                  cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per first-pass duplicate: kit-transfer patch count and lowest patch id."""
    d = _detection(spark, root, [report_date], cfg)
    return d.summary.select("order_request_id", "tkpc_ct", "first_patch_id")


def latest_tests(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                 cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per first-pass duplicate: ordered test names and statuses."""
    return _detection(spark, root, [report_date], cfg).tests


def request_patch_info(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                       cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per first-pass duplicate: transfer count, first author's email, test lists."""
    t = _tables(spark, root)
    d = RP.Detection(t, [report_date], cfg)
    return CL.request_patch_info(d.summary, d.tests, t.users)


def _latest(spark: SparkSession, root: str, report_date: dt.date, cfg: ReportConfig, field: str) -> DataFrame:
    d = _detection(spark, root, [report_date], cfg)
    ids = d.refined.select(F.col("id").alias("order_request_id"))
    facts = d.candidate_facts.join(ids, "order_request_id", "left_semi")
    return CL.latest_field(CL.newest_mentions(CL.mentions_of(facts)), field)


def latest_specimen(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                    cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per refined duplicate: specimen barcode and date of the newest specimen patches."""
    return _latest(spark, root, report_date, cfg, "specimen")


def latest_panel_code(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                      cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per refined duplicate: raw panel code of the newest patches naming one."""
    return _latest(spark, root, report_date, cfg, "raw_panel_code")


def latest_status(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                  cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per refined duplicate: status display name of the newest patches setting it."""
    return _latest(spark, root, report_date, cfg, "status")


def request_test_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every element of every patch's sub-products array."""
    return CL.test_lines(CL.parsed_patches(_tables(spark, root).patches))


def current_test_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per request and test name, the lines of the highest patch id naming it."""
    lines = CL.test_lines(CL.parsed_patches(_tables(spark, root).patches))
    return CL.current_test_lines(lines).select(
        "patch_id", "position", "order_request_id", "test_offering_name", "test_status")


def request_current_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per request and field, the newest patches mentioning it (ties kept)."""
    return CL.current_fields(CL.parsed_patches(_tables(spark, root).patches))


def request_field_history(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a request's specimen, panel code or status kept its values."""
    return CL.field_history(CL.parsed_patches(_tables(spark, root).patches))


def order_state_at_placement(spark: SparkSession, root: str) -> DataFrame:
    """Specimen, panel code and status of a request as they stood when each of its lab orders was placed."""
    t = _tables(spark, root)
    return CL.state_at_orders(CL.parsed_patches(t.patches), t.requests, t.lab_orders)


def status_paths(spark: SparkSession, root: str) -> DataFrame:
    """The frequent orders in which request statuses follow each other."""
    return CL.status_paths(CL.parsed_patches(_tables(spark, root).patches))


def kit_transfer_counts(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per request: kit-transfer patches and all patches."""
    t = _tables(spark, root)
    return CL.kit_transfer_counts(t.requests, t.patches, cfg)


def first_patch_author(spark: SparkSession, root: str) -> DataFrame:
    """Per request id in the log: lowest patch id, its author and email."""
    t = _tables(spark, root)
    return CL.first_patch_author(t.patches, t.users)


def author_patch_activity(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Change-log volume per author."""
    t = _tables(spark, root)
    return CL.author_patch_activity(t.patches, t.users, cfg)


def patch_json_validation(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Per patch: does it parse, and which report paths it carries.

    Patches whose data is NULL or not a JSON object are written (id and raw
    text) to ``quarantine``.
    """
    t = _tables(spark, root)
    return CL.validate_patches(t.patches, quarantine or scratch_dir(spark, "patch-quarantine"))


# --- identities ------------------------------------------------------------------

def identity_previous_request(spark: SparkSession, root: str) -> DataFrame:
    """Every named request with its identity's previous request and rounded gap."""
    return ID.previous_request(_tables(spark, root).requests).select(
        "id", "identity_size", "prev_id", "prev_created_at", "gap_days")


def identity_request_chains(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Re-order chains of every identity."""
    return ID.request_chains(_tables(spark, root).requests, cfg)


def reorder_gap_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Re-orders per product and rounded gap."""
    return ID.gap_distribution(ID.previous_request(_tables(spark, root).requests))


def reorder_gap_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate gap quantiles per product."""
    return ID.gap_quantiles(ID.previous_request(_tables(spark, root).requests), accuracy)


def reorder_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of identities that have not re-ordered after n days, per product."""
    return ID.reorder_survival(_tables(spark, root).requests)


def identity_group_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Size and span of every identity group."""
    return ID.group_sizes(_tables(spark, root).requests)


def normalized_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Identity groups that merge only when blanks, case and accents are ignored."""
    return ID.normalized_identity_groups(_tables(spark, root).requests)


def patient_resolution(spark: SparkSession, root: str) -> DataFrame:
    """A patient id for every named request that survives typing slips in names and birth dates."""
    return PA.resolve_patients(_tables(spark, root).requests)


def patient_match_weights(spark: SparkSession, root: str) -> DataFrame:
    """How sure it is that two requests belong to one patient, given which of their details agree."""
    return MA.match_weights(_tables(spark, root).requests)


def request_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Requests detection can never report, with the reason."""
    t = _tables(spark, root)
    return DET.request_exclusions(t.requests, t.products)


# --- enrichment -----------------------------------------------------------------

def _refined_requests(t: Tables, report_date: dt.date, cfg: ReportConfig) -> DataFrame:
    ids = RP.Detection(t, [report_date], cfg).refined.select("id").distinct()
    return t.requests.join(ids, "id", "left_semi")


def clinic_crm_ids(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                   cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct CRM ids of each existing clinic with a refined duplicate of D."""
    t = _tables(spark, root)
    clinics = _refined_requests(t, report_date, cfg).select("clinic_id").distinct()
    return EN.clinic_crm_ids(clinics, t.clinics, t.crm_ids, t.content_types, cfg)


def clinic_vendors(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                   cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct vendor names of each clinic with a refined duplicate of D."""
    t = _tables(spark, root)
    clinics = _refined_requests(t, report_date, cfg).select("clinic_id").distinct()
    return EN.clinic_vendors(clinics, t.clinic_emr_settings, t.emr_vendors)


def clinic_barcode_volume(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                          cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per refined duplicate of D with a clinic: distinct barcodes of the clinic's window."""
    t = _tables(spark, root)
    dups = _refined_requests(t, report_date, cfg).where(F.col("clinic_id").isNotNull()).select("id", "clinic_id")
    volume = EN.daily_barcode_volume(t.requests, [report_date], cfg, clinics=dups.select("clinic_id").distinct())
    return dups.join(volume.select("clinic_id", "barcode_volume"), "clinic_id").select(
        F.col("id").alias("order_request_id"), F.col("barcode_volume").alias("barcode_count"))


def order_sample_count(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                       cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per refined duplicate of D with orders: rows of its order, kit, sample chain."""
    t = _tables(spark, root)
    req = _refined_requests(t, report_date, cfg).select("id", "uuid")
    chains = EN.order_chains(t.lab_orders, t.kits, t.samples, req.select("uuid"))
    return req.join(chains, "uuid").select(F.col("id").alias("order_request_id"), "sample_count")


def redundant_lab_orders(spark: SparkSession, root: str, first: dt.date = HISTORY_FIRST,
                         last: dt.date = HISTORY_LAST, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lab orders that repeat an earlier one of the same duplicate group, with their kits and samples."""
    t = _tables(spark, root)
    groups = RP.Detection(t, _dates(first, last), cfg).refined
    return EN.redundant_orders(groups, t.requests, t.lab_orders, t.kits, t.samples)


def open_order_peak(spark: SparkSession, root: str) -> DataFrame:
    """Per clinic, the most lab orders that waited for their sample at one time, and when."""
    t = _tables(spark, root)
    return CN.open_order_peaks(t.requests, t.lab_orders, t.kits, t.samples)


def clinic_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of clinics that share unusually many patients."""
    return CN.clinic_overlap(_tables(spark, root).requests)


def clinic_communities(spark: SparkSession, root: str) -> DataFrame:
    """Groups of clinics between which patients move."""
    return CN.clinic_communities(_tables(spark, root).requests)


def clinic_directory(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every clinic with its CRM ids and vendor names."""
    t = _tables(spark, root)
    return EN.clinic_directory(t.clinics, t.crm_ids, t.content_types, t.clinic_emr_settings, t.emr_vendors, cfg)


def object_crm_ids(spark: SparkSession, root: str, app_label: str = "healthcare",
                   model: str = "provider") -> DataFrame:
    """Distinct CRM ids and link count per object of one content type."""
    t = _tables(spark, root)
    return EN.object_crm_ids(t.crm_ids, t.content_types, app_label, model)


def request_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per request: converted, orders and order-chain rows."""
    t = _tables(spark, root)
    return EN.request_conversion(t.requests, t.lab_orders, t.kits, t.samples)


def clinic_daily_barcode_volume(spark: SparkSession, root: str, first: dt.date = MONTH_FIRST,
                                last: dt.date = MONTH_LAST, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per report date and clinic: distinct barcodes and named requests of the window."""
    return EN.daily_barcode_volume(_tables(spark, root).requests, _dates(first, last), cfg)


def clinic_barcode_volume_approx(spark: SparkSession, root: str, first: dt.date = MONTH_FIRST,
                                 last: dt.date = MONTH_LAST, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Like clinic_daily_barcode_volume, with HLL sketches instead of exact distincts."""
    return EN.daily_barcode_volume(_tables(spark, root).requests, _dates(first, last), cfg, approximate=True)


def request_profile(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One enriched row per request for ad hoc analysis."""
    return RP.request_profile(_tables(spark, root), cfg)


def reference_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose references resolve to nothing, per link the report follows."""
    return QU.reference_integrity(_tables(spark, root))


# --- the report -----------------------------------------------------------------

def duplicate_report(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                     cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw report of D in report order, with ``position``."""
    raw = RP.with_positions(RP.report_rows(_tables(spark, root), [report_date], cfg))
    return raw.drop("report_date")


def format_report(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                  cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Display values of D's report."""
    return RP.format_report(duplicate_report(spark, root, report_date, cfg), cfg)


def row_highlights(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                   cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Highlight colours of D's report rows."""
    return RP.row_highlights(duplicate_report(spark, root, report_date, cfg), cfg)


def daily_duplicate_report(spark: SparkSession, root: str, year: int = 2024, month: int = 2, day: int = 15,
                           output: str | None = None, cfg: ReportConfig = DEFAULT_CONFIG,
                           fmt: str = "parquet") -> DataFrame:
    """Build, store and read back the formatted report partition of one date (Parquet or CSV)."""
    report_date = RS.validate_date(year, month, day)
    store = output or scratch_dir(spark, "daily-report")
    return RP.store_report_dates(_tables(spark, root), store, [report_date], cfg, run_id=None, fmt=fmt)


def monthly_duplicate_report(spark: SparkSession, root: str, year: int = 2024, month: int = 2,
                             today: dt.date = dt.date(2024, 3, 5), output: str | None = None,
                             run_id: str | None = None, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store the daily reports of every eligible day of a month; read them back."""
    dates = RS.month_report_dates(year, month, today)
    store = output or scratch_dir(spark, "monthly-report")
    return RP.store_report_dates(_tables(spark, root), store, dates, cfg,
                                 run_id=run_id or f"month-{int(year):04d}-{int(month):02d}")


def report_range_backfill(spark: SparkSession, root: str, first: dt.date = HISTORY_FIRST,
                          last: dt.date = HISTORY_LAST, output: str | None = None, run_id: str | None = None,
                          chunk_days: int = 31, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store the daily report of every date in the range, resumable by ``run_id``."""
    store = output or scratch_dir(spark, "report-backfill")
    return RP.store_report_dates(_tables(spark, root), store, _dates(first, last), cfg,
                                 run_id=run_id or f"range-{first}-{last}", chunk_days=chunk_days)


def duplicate_report_changes(spark: SparkSession, root: str, report_date: dt.date = REPORT_DATE,
                             first_run: dt.datetime = FIRST_RUN, output: str | None = None,
                             cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report rows that data entered since ``first_run`` added to or removed from one date.

    Stores the report as of that time under ``output``/before and the present
    one under ``output``/after, and compares them.
    """
    t = _tables(spark, root)
    store = output or scratch_dir(spark, "report-changes")
    before = RP.store_report_dates(RP.tables_before(t, first_run), f"{store}/before", [report_date], cfg)
    return RP.report_changes(before, RP.store_report_dates(t, f"{store}/after", [report_date], cfg))


# --- extracts -------------------------------------------------------------------

def request_table_extract(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Snapshot the request table into the lake with its declared schema."""
    return EX.snapshot(EX.parquet_source(spark, root, "requests"), "requests",
                       output or scratch_dir(spark, "requests-snapshot"))


def patch_table_extract(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Snapshot the change-log table into the lake, JSON text unchanged."""
    return EX.snapshot(EX.parquet_source(spark, root, "patches"), "patches",
                       output or scratch_dir(spark, "patches-snapshot"))

