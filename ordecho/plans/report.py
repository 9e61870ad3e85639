"""The duplicate report: detection, enrichment, order, display values.

:func:`report_rows` builds the raw report for any set of report dates in one
Spark job (one row per reported request and date, multiplied by its matching
lab orders and by tied newest patches, as the report has always listed them).
:func:`format_report` and :func:`row_highlights` are pure projections of it;
:func:`display_rows` applies both in one projection for storage.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordecho.config import DEFAULT_CONFIG, ReportConfig
from ordecho.functions import display as V
from ordecho.functions.names import initial
from ordecho.operators.latest import keep_group_max
from ordecho.operators.position import add_position
from ordecho.plans import changelog as CL
from ordecho.plans import detection as DET
from ordecho.plans import enrichment as EN
from ordecho.session import checkpointed
from ordecho.sources import report_store as RS
from ordecho.sources.tables import SCHEMAS, FrameTables, Tables

RAW_COLUMNS = [
    "patient_first_name", "patient_last_name", "patient_dob", "id", "accession_id", "requisition_number",
    "barcode", "created_at", "clinic_id", "clinic_external_id", "crm_ids", "clinic_name",
    "clinic_barcode_volume", "clinic_emr_enabled_on", "created_by_id", "vendors", "product_id", "product_name",
    "test_offering_names", "test_statuses", "order_flow", "tkpc", "order_sample_count", "converted",
    "specimen_barcode", "specimen_collection_date", "raw_panel_code", "status",
]
HIDDEN_ALWAYS = ["clinic_id", "crm_ids"]
NAME_COLUMNS = ["patient_first_name", "patient_last_name"]
COLOR_COLUMNS = ["row_color", "order_flow_color", "tkpc_color", "converted_color", "order_sample_count_color"]


def column_reindex(df: DataFrame, fields: T.StructType) -> DataFrame:
    """``df`` with exactly the columns of ``fields``, in that order.

    Unlisted columns are dropped and missing ones added as typed NULLs.
    """
    present = set(df.columns)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in present
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in fields.fields])


def report_order() -> list[Column]:
    """Product, last name, first name (case-folded), newest first, then id."""
    return [F.col("product_id").asc(), F.lower("patient_last_name").asc(), F.lower("patient_first_name").asc(),
            F.col("created_at").desc(), F.col("id").asc()]


class Detection:
    """Both detection passes for a set of report dates, with the change-log
    facts the second pass needs (kept for the enrichment that follows).

    Stages after the first pass run when they are first asked for.

    With ``materialize`` the first-pass rows, what the change log says of their
    requests, the test lists and the refined duplicates are checkpointed to
    the shared checkpoint folder: every later branch of the report starts
    from those stored rows instead of re-planning and re-running detection,
    and an executor loss never recomputes them.
    """

    def __init__(self, t: Tables, dates: list[dt.date], cfg: ReportConfig = DEFAULT_CONFIG,
                 materialize: bool = True):
        self.materialize = materialize
        self.dates = dates
        keep = self.keep
        self.first = keep(DET.first_pass(t.requests, dates, cfg, keep=keep if materialize else None))
        self.first_ids = self.first.select("id").distinct()
        self._tables, self._cfg = t, cfg

    def keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` when materialising, else return it as it is."""
        return checkpointed(df) if self.materialize else df

    @cached_property
    def candidate_facts(self) -> DataFrame:
        """What the patches of the first-pass duplicates say, with their authors and endpoints."""
        return self.keep(CL.patch_facts(CL.parsed_patches(self._tables.patches, self.first_ids),
                                        "created_by_id", "created_by_endpoint"))

    @cached_property
    def tests(self) -> DataFrame:
        return self.keep(CL.tests_of_lines(CL.lines_of(self.candidate_facts, keep_empty=True)))

    @cached_property
    def summary(self) -> DataFrame:
        return CL.patch_summary(self.candidate_facts.withColumnRenamed("patch_id", "id"), self.first_ids, self._cfg)

    @cached_property
    def refined(self) -> DataFrame:
        return self.keep(DET.second_pass(self.first, self._tables.products, self.tests, self._cfg))

    @cached_property
    def reported(self) -> DataFrame:
        """All request columns of the refined duplicates, one row per request."""
        ids = self.refined.select("id").distinct()
        return self.keep(DET.named_in_lookback(self._tables.requests, self.dates, self._cfg).join(ids, "id", "left_semi"))


def _by_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("order_request_id", "id")


def report_rows(t: Tables, dates: list[dt.date], cfg: ReportConfig = DEFAULT_CONFIG,
                detection: Detection | None = None) -> DataFrame:
    """Raw report rows for ``dates``: report_date plus the 28 report columns.

    One row per refined duplicate and date, repeated for each lab order whose
    request uuid matches exactly and for each tied newest specimen, panel-code
    and status patch.  Missing lookups give NULL.
    """
    t.open_all()
    d = detection or Detection(t, dates, cfg)
    refined = d.refined.select("report_date", "id")
    dup_ids = refined.select("id").distinct()
    patched_ids = dup_ids.withColumnRenamed("id", "order_request_id")
    # The current fields and the requests with their orders do not need each other, so their jobs run side by side.
    with ThreadPoolExecutor(1) as pool:
        current_fields = pool.submit(lambda: d.keep(CL.newest_mentions(
            CL.mentions_of(d.candidate_facts.join(patched_ids, "order_request_id", "left_semi")))))
        req = d.reported
        dup_orders = d.keep(t.lab_orders.select("id", "order_request_uuid").join(
            req.select(F.col("uuid").alias("order_request_uuid")), "order_request_uuid", "left_semi"))
        reports = refined.groupBy("id").agg(F.collect_list("report_date").alias("_dates"))
        info = CL.request_patch_info(d.summary.join(patched_ids, "order_request_id", "left_semi"), d.tests, t.users)
        clinic_ids = req.select("clinic_id").where(F.col("clinic_id").isNotNull()).distinct()
        crm = EN.clinic_crm_ids(clinic_ids, t.clinics, t.crm_ids, t.content_types, cfg)
        vendors = EN.clinic_vendors(clinic_ids, t.clinic_emr_settings, t.emr_vendors)
        volumes = EN.daily_barcode_volume(t.requests, dates, cfg, clinics=clinic_ids).groupBy("clinic_id").agg(
            F.map_from_entries(F.collect_list(F.struct("report_date", "barcode_volume"))).alias("_volumes"))
        chains = EN.order_chains(dup_orders, t.kits, t.samples).select(
            "uuid", F.col("sample_count").alias("order_sample_count"))
        current = current_fields.result()
    orders = dup_orders.select(F.col("order_request_uuid").alias("uuid"), F.col("id").alias("_order_id"))
    products = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    clinics = t.clinics.select(F.col("id").alias("clinic_id"), F.col("external_id").alias("clinic_external_id"),
                               F.col("name").alias("clinic_name"), F.col("emr_enabled_on").alias("clinic_emr_enabled_on"))

    # One row per clinic, so that the rows of a busy clinic are joined once,
    # in a join that can be split.  Settings and requests may name clinics that are missing.
    clinics = (clinics.join(vendors, "clinic_id", "full").join(crm, "clinic_id", "left")
               .join(volumes, "clinic_id", "full"))

    # A request is joined once, however many dates report it, and repeated for
    # them at the end.  Joins by request id and by request uuid are grouped, so
    # that consecutive sort-merge joins share one partitioning; the joins that
    # multiply rows (tied patches, several orders) come last in their group.
    out = (req
           .join(reports, "id")
           .join(_by_id(info), "id", "left")
           .join(_by_id(CL.latest_field(current, "specimen")).drop("patch_id"), "id", "left")
           .join(_by_id(CL.latest_field(current, "raw_panel_code")).drop("patch_id"), "id", "left")
           .join(_by_id(CL.latest_field(current, "status")).drop("patch_id"), "id", "left")
           .join(products, "product_id", "left")
           .join(chains, "uuid", "left")
           .join(orders, "uuid", "left")
           .join(clinics, "clinic_id", "left")
           .withColumn("report_date", F.explode("_dates"))
           .withColumn("clinic_barcode_volume", F.try_element_at("_volumes", F.col("report_date")))
           .withColumn("tkpc", F.coalesce("tkpc_ct", F.lit(0)).cast("bigint"))
           .withColumn("converted", F.col("_order_id").isNotNull()))
    return out.select("report_date", *RAW_COLUMNS)


def with_positions(rows: DataFrame) -> DataFrame:
    """Add ``position``: 1-based place in report order within each report date."""
    return add_position(rows, ["report_date"], report_order())


def format_report(raw: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Display values of the raw report (other columns pass through).

    Links for id, clinic external id, clinic name (to the last CRM id) and
    barcode; order-flow labels; converted wording; created_at in UTC without
    zone.  clinic_id and crm_ids are dropped, and the names too unless
    ``cfg.show_names`` (then they are cut to initials).
    """
    return raw.select(*_formatted(raw, cfg))


def _formatted(raw: DataFrame, cfg: ReportConfig) -> list[Column]:
    links, excel = cfg.links, cfg.for_excel
    id_text = F.col("id").cast("string")
    values = {
        "id": V.hyperlink(V.fill_template(links.request_url, "{id}", id_text), id_text, excel),
        "clinic_external_id": F.when(
            F.col("clinic_id").isNotNull(),
            V.hyperlink(V.fill_template(links.clinic_url, "{id}", F.col("clinic_id").cast("string")),
                        F.col("clinic_external_id"), excel)),
        "clinic_name": F.when(
            F.col("crm_ids").isNull(), F.col("clinic_name")).otherwise(
            V.hyperlink(V.fill_template(links.crm_url, "{id}", V.last_token(F.col("crm_ids"))),
                        F.col("clinic_name"), excel)),
        "barcode": V.hyperlink(V.fill_template(links.barcode_url, "{barcode}", F.col("barcode")),
                               F.col("barcode"), excel),
        "order_flow": V.enum_label(F.col("order_flow"), cfg.flow_names),
        "converted": V.converted_label(F.col("converted")),
        "created_at": F.col("created_at").cast("timestamp_ntz"),
        "patient_first_name": initial("patient_first_name"),
        "patient_last_name": initial("patient_last_name"),
    }
    hidden = set(HIDDEN_ALWAYS) | (set() if cfg.show_names else set(NAME_COLUMNS))
    return [values.get(c, F.col(c)).alias(c) for c in raw.columns if c not in hidden]


def _colors(raw: DataFrame, cfg: ReportConfig) -> list[Column]:
    flow = V.enum_label(F.col("order_flow"), cfg.flow_names)
    return [
        V.identity_color(initial("patient_first_name"), initial("patient_last_name")).alias("row_color"),
        V.order_flow_color(flow).alias("order_flow_color"),
        V.transfer_count_color(F.col("tkpc")).alias("tkpc_color"),
        V.converted_color(F.col("converted")).alias("converted_color"),
        V.sample_count_color(F.col("order_sample_count")).alias("order_sample_count_color"),
    ]


def row_highlights(raw: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Highlight colours per raw report row, with its id and position."""
    keep = [c for c in ("report_date", "id", "position") if c in raw.columns]
    return raw.select(*keep, *_colors(raw, cfg))


def display_rows(raw: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Formatted values and highlight colours in one projection.

    ``raw`` carries report_date and position; they lead the output.
    """
    lead = ["report_date", "position"]
    body = [c for c in _formatted(raw.drop(*lead), cfg)]
    return raw.select(*[F.col(c) for c in lead], *body, *_colors(raw, cfg))


def _display_schema() -> T.StructType:
    raw = {"patient_dob": T.DateType(), "clinic_barcode_volume": T.LongType(), "clinic_emr_enabled_on": T.DateType(),
           "product_id": T.LongType(), "tkpc": T.LongType(), "order_sample_count": T.LongType(),
           "created_at": T.TimestampNTZType()}
    body = [c for c in RAW_COLUMNS if c not in HIDDEN_ALWAYS and c not in NAME_COLUMNS]
    fields = [T.StructField("report_date", T.DateType()), T.StructField("position", T.IntegerType())]
    fields += [T.StructField(c, raw.get(c, T.StringType())) for c in body]
    fields += [T.StructField(c, T.StringType()) for c in COLOR_COLUMNS]
    return T.StructType(fields)


DISPLAY_SCHEMA = _display_schema()


def stored_rows(t: Tables, dates: list[dt.date], cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Formatted and highlighted rows of ``dates`` as they are stored, in the store's column order."""
    return column_reindex(display_rows(with_positions(report_rows(t, dates, cfg)), cfg), DISPLAY_SCHEMA)


def store_report_dates(t: Tables, store: str, dates: list[dt.date], cfg: ReportConfig = DEFAULT_CONFIG,
                       run_id: str | None = None, chunk_days: int = 31, fmt: str = "parquet") -> DataFrame:
    """Compute the stored report of ``dates``, replace their partitions, read them back.

    Without ``run_id`` all dates are computed in one job.  With it, dates run
    in chunks of ``chunk_days`` and a repeated call with the same id resumes
    after the last committed chunk.  Hidden name columns are left out of the
    store unless ``cfg.show_names``.
    """
    if cfg.show_names:
        raise ValueError("the dated store holds the report without patient names")
    if dates:
        if run_id is None:
            RS.write_dates(stored_rows(t, dates, cfg), store, dates, presorted=True, fmt=fmt)
        else:
            RS.run_in_chunks(t.spark, store, sorted(dates), run_id, lambda chunk: stored_rows(t, chunk, cfg),
                             chunk_days, presorted=True, fmt=fmt)
    return RS.read_dates(t.spark, store, DISPLAY_SCHEMA, dates, fmt=fmt)


def request_profile(t: Tables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One enriched row per request: clinic, product, change-log state, author, tests, conversion.

    The current status, specimen barcode and panel code come from the newest
    patch mentioning each field, the highest patch id among tied ones.  The
    change log is parsed once; its extracted facts are checkpointed and feed
    both the test lists and the current fields.
    """
    facts = checkpointed(CL.patch_facts(CL.parsed_patches(t.patches)))
    current = keep_group_max(CL.mentions_of(facts), ["order_request_id", "field"], "created_at", "patch_id")
    fields = current.groupBy(F.col("order_request_id").alias("id")).agg(
        F.max(F.when(F.col("field") == "status", F.col("value"))).alias("status"),
        F.max(F.when(F.col("field") == "specimen", F.col("value"))).alias("specimen_barcode"),
        F.max(F.when(F.col("field") == "raw_panel_code", F.col("value"))).alias("raw_panel_code"))
    tests = _by_id(CL.tests_of_lines(CL.lines_of(facts, keep_empty=True)))
    emails = t.users.select(F.col("id").alias("first_author_id"), F.col("email").alias("first_author_email"))
    log = _by_id(CL.patch_summary(t.patches, t.requests, cfg)).join(emails, "first_author_id", "left").select(
        "id", F.col("tkpc_ct").alias("transfer_patches"), "first_author_email")
    conversion = EN.request_conversion(t.requests, t.lab_orders, t.kits, t.samples).select(
        "id", "converted", "orders")
    products = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    clinics = t.clinics.select(F.col("id").alias("clinic_id"), F.col("name").alias("clinic_name"))
    return (t.requests.select("id", "product_id", "clinic_id", "created_at")
            .join(products, "product_id", "left").join(clinics, "clinic_id", "left")
            .join(log, "id", "left").join(tests, "id", "left")
            .join(fields, "id", "left").join(conversion, "id", "left")
            .select("id", "product_id", "product_name", "clinic_id", "clinic_name", "created_at",
                    "transfer_patches", "first_author_email", "test_offering_names", "test_statuses",
                    "status", "specimen_barcode", "raw_panel_code", "converted", "orders"))


WATERMARK_SCHEMA = T.StructType([T.StructField("watermark", T.LongType()), T.StructField("run_at", T.TimestampType()),
                                 T.StructField("pending", T.ArrayType(T.DateType()))])


def _last_catch_up(spark, path: str) -> tuple[int | None, set[dt.date]]:
    """The highest request id already looked at, and the affected dates that still wait for a rerun."""
    if not RS.path_exists(spark, path):
        return None, set()
    last = spark.read.schema(WATERMARK_SCHEMA).parquet(path).orderBy(F.desc("run_at")).first()
    return (None, set()) if last is None else (last["watermark"], set(last["pending"] or ()))


def stored_watermark(spark, path: str) -> int | None:
    """The highest request id already looked at, or None before the first run."""
    return _last_catch_up(spark, path)[0]


def catch_up(t: Tables, store: str, watermark_path: str, first: dt.date | None = None, last: dt.date | None = None,
             cfg: ReportConfig = DEFAULT_CONFIG, initial_watermark: int | None = None) -> list[dt.date]:
    """Rerun the stored reports whose input changed since the last run.

    New requests are those above the stored watermark (or ``initial_watermark``
    on the first run); every report date whose lookback holds one of them is
    recomputed and its partition replaced.  With ``first`` or ``last``, dates
    outside that range are not rerun now but stay pending, for the first later
    call whose range holds them.  The new watermark (the highest request id
    seen) and the pending dates are appended only after the reruns, so a stop
    before that point reruns the same dates next time.  Returns the rerun dates.
    """
    spark = t.spark
    watermark, pending = _last_catch_up(spark, watermark_path)
    if watermark is None:
        watermark = -1 if initial_watermark is None else initial_watermark
    top = t.requests.agg(F.max("id")).first()[0]
    affected = pending | {r["report_date"] for r in DET.rerun_dates(t.requests, watermark, cfg).collect()}
    dates = sorted(d for d in affected if (first is None or d >= first) and (last is None or d <= last))
    if dates:
        store_report_dates(t, store, dates, cfg)
    left = sorted(affected - set(dates))
    if (top is not None and top > watermark) or set(left) != pending:
        row = (max(watermark, -1 if top is None else int(top)), dt.datetime.now(dt.timezone.utc), left)
        spark.createDataFrame([row], WATERMARK_SCHEMA).coalesce(1).write.mode("append").parquet(watermark_path)
    return dates


def _entered_before(rows: DataFrame, time: dt.datetime) -> DataFrame:
    """Rows whose id is below that of every row created at or after ``time``."""
    first = rows.where(F.col("created_at") >= time).agg(F.min("id")).first()[0]
    return rows if first is None else rows.where(F.col("id") < first)


def tables_before(t: Tables, time: dt.datetime) -> Tables:
    """The tables with only those requests and patches that had been entered before ``time``."""
    frames = {name: t.table(name) for name in SCHEMAS}
    return FrameTables(t.spark, frames | {name: _entered_before(frames[name], time) for name in ("requests", "patches")})


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that a stored run has beyond an earlier one ('added') and the reverse ('removed').

    Rows are compared on every column except their position, and repeated
    rows count.  A request whose values changed has a row of each kind.
    """
    before, after = before.drop("position"), after.drop("position")
    added = after.exceptAll(before).select(F.lit("added").alias("change"), "*")
    return added.unionByName(before.exceptAll(after).select(F.lit("removed").alias("change"), "*"))
