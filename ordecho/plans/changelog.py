"""The request change log: JSON patches and what they say about each request.

Patches are partial JSON documents; a field's current value comes from the
newest patch that mentions it.  Documents are parsed once to VARIANT
(:func:`parsed_patches`), optionally after a semi-join that keeps only the
requests of interest, so no JSON is parsed for requests a report never shows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordecho.config import DEFAULT_CONFIG, ReportConfig
from ordecho.functions import jsonfn as J
from ordecho.operators.latest import keep_group_max
from ordecho.operators.strings import ordered_join
from ordecho.session import stored

TEST_ORDER = "test_offering_name ASC NULLS LAST, patch_id, position"
FIELDS = ("specimen", "raw_panel_code", "status")


def parsed_patches(patches: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Patches with their document parsed to ``doc`` (VARIANT, NULL if invalid).

    ``ids`` (a column ``id``) restricts the log to those requests first.
    """
    if ids is not None:
        patches = patches.join(ids.select(F.col("id").alias("order_request_id")), "order_request_id", "left_semi")
    return patches.select("id", "order_request_id", "created_at", "created_by_id", "created_by_endpoint",
                          J.parse_doc("data").alias("doc"))


def _field_entries(doc):
    """One struct per report field: its name, whether the patch mentions it, and its values."""
    return F.array(
        F.struct(F.lit("specimen").alias("field"), J.has_path(doc, J.SPECIMEN).alias("present"),
                 J.text_at(doc, J.SPECIMEN_BARCODE).alias("value"),
                 J.text_at(doc, J.SPECIMEN_COLLECTION_DATE).alias("value2")),
        F.struct(F.lit("raw_panel_code").alias("field"), J.has_path(doc, J.RAW_PANEL_CODE).alias("present"),
                 J.text_at(doc, J.RAW_PANEL_CODE).alias("value"), F.lit(None).cast("string").alias("value2")),
        F.struct(F.lit("status").alias("field"), J.has_path(doc, J.STATUS_NAME).alias("present"),
                 J.text_at(doc, J.STATUS_NAME).alias("value"), F.lit(None).cast("string").alias("value2")))


def patch_facts(parsed: DataFrame, *carry: str) -> DataFrame:
    """Everything the reports read from a patch document, extracted in one pass.

    Columns: patch_id, order_request_id, created_at, ``tests`` (the
    sub-products array as structs of test_offering_name and test_status;
    NULL unless the value is a JSON array) and ``mentions`` (the report
    fields the patch mentions, as structs of field, value and value2; NULL
    when the document did not parse).  Jobs that need both test lines and
    field mentions of many patches checkpoint this narrow projection instead
    of parsing the JSON text twice.  ``carry`` names further columns to keep.
    """
    doc = F.col("doc")
    items = F.transform(J.array_at(doc, J.SUB_PRODUCTS), lambda item: F.struct(
        J.text_at(item, "$.test_offering_name").alias("test_offering_name"),
        J.text_at(item, "$.test_status").alias("test_status")))
    present = F.transform(F.filter(_field_entries(doc), lambda e: e["present"]), lambda e: F.struct(
        e["field"].alias("field"), e["value"].alias("value"), e["value2"].alias("value2")))
    return parsed.select(F.col("id").alias("patch_id"), "order_request_id", "created_at",
                         *carry, items.alias("tests"), F.when(doc.isNotNull(), present).alias("mentions"))


def lines_of(facts: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Test lines of :func:`patch_facts` rows (see :func:`test_lines`)."""
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return (facts.where(F.col("tests").isNotNull())
            .select("patch_id", "order_request_id", explode("tests").alias("position", "_t"))
            .select("patch_id", "order_request_id", "position",
                    F.col("_t.test_offering_name").alias("test_offering_name"),
                    F.col("_t.test_status").alias("test_status")))


def mentions_of(facts: DataFrame) -> DataFrame:
    """Field mentions of :func:`patch_facts` rows (see :func:`field_mentions`)."""
    return (facts.select("order_request_id", "patch_id", "created_at", F.explode("mentions").alias("_e"))
            .select("order_request_id", "_e.field", "patch_id", "created_at", "_e.value", "_e.value2"))


def test_lines(parsed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per element of each patch's ``order_product.sub_products`` array.

    Columns: patch_id, order_request_id, position (0-based), test_offering_name,
    test_status.  Patches whose value is not an array give no rows.  With
    ``keep_empty`` a patch with an empty array gives one row with NULL
    position, which records that the request has an array patch.
    """
    arr = J.array_at(F.col("doc"), J.SUB_PRODUCTS)
    explode = F.posexplode_outer if keep_empty else F.posexplode
    lines = parsed.where(arr.isNotNull()).select(
        F.col("id").alias("patch_id"), "order_request_id", explode(arr).alias("position", "_item"))
    return lines.select(
        "patch_id", "order_request_id", "position",
        J.text_at(F.col("_item"), "$.test_offering_name").alias("test_offering_name"),
        J.text_at(F.col("_item"), "$.test_status").alias("test_status"))


def current_test_lines(lines: DataFrame) -> DataFrame:
    """Per (request, test name): the lines of the highest patch id naming it.

    NULL names form one group; repeats inside the winning patch stay.
    """
    return keep_group_max(lines, ["order_request_id", "test_offering_name"], "patch_id",
                          null_safe=("test_offering_name",))


def latest_tests(parsed: DataFrame) -> DataFrame:
    """Ordered test names and statuses per request.

    Every test ever listed in an array patch, each with the lines of its
    highest patch id; joined with ';' ordered by name (NULL last), patch id
    and array position.  NULL names are skipped in the name list but their
    statuses are kept; NULL statuses are skipped.  Requests whose array
    patches are all empty get NULL lists.
    """
    return tests_of_lines(test_lines(parsed, keep_empty=True))


def tests_of_lines(lines: DataFrame) -> DataFrame:
    """:func:`latest_tests` from test lines taken with ``keep_empty``."""
    kept = current_test_lines(lines.where(F.col("position").isNotNull()))
    empty = lines.where(F.col("position").isNull())
    return kept.unionByName(empty).groupBy("order_request_id").agg(
        ordered_join("test_offering_name", ";", TEST_ORDER).alias("test_offering_names"),
        ordered_join("test_status", ";", TEST_ORDER).alias("test_statuses"))


def patch_summary(patches: DataFrame, ids: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per id: kit-transfer patch count (0 without patches), lowest patch id and its author."""
    agg = patches.groupBy("order_request_id").agg(
        F.count_if(F.col("created_by_endpoint") == cfg.transfer_endpoint).alias("tkpc_ct"),
        F.min("id").alias("first_patch_id"),
        F.min_by("created_by_id", "id").alias("first_author_id"))
    return (ids.select(F.col("id").alias("order_request_id")).join(agg, "order_request_id", "left")
            .withColumn("tkpc_ct", F.coalesce("tkpc_ct", F.lit(0)).cast("bigint")))


def request_patch_info(summary: DataFrame, tests: DataFrame, users: DataFrame) -> DataFrame:
    """Transfer count, first author's email (as ``created_by_id``) and test lists per id."""
    emails = users.select(F.col("id").alias("first_author_id"), F.col("email").alias("created_by_id"))
    return (summary.join(emails, "first_author_id", "left").join(tests, "order_request_id", "left")
            .select("order_request_id", "tkpc_ct", "created_by_id", "test_offering_names", "test_statuses"))


def field_mentions(parsed: DataFrame) -> DataFrame:
    """One row per (patch, field) the patch mentions, with the field's values.

    Fields: 'specimen' (top-level key specimen; value = specimen.barcode,
    value2 = specimen.collection_date), 'raw_panel_code' (key of the
    external_identifiers object), 'status' (key display_name of the status
    object).  A key counts even when its value is JSON null.
    """
    doc = F.col("doc")
    # A malformed document mentions nothing; filtering on it first would parse every document again.
    return (parsed
            .select("order_request_id", F.col("id").alias("patch_id"), "created_at",
                    F.explode(F.filter(_field_entries(doc), lambda e: e["present"])).alias("_e"))
            .select("order_request_id", "_e.field", "patch_id", "created_at", "_e.value", "_e.value2"))


def current_fields(parsed: DataFrame) -> DataFrame:
    """Per request and field, the mentions with the newest created_at (ties kept)."""
    return newest_mentions(field_mentions(parsed))


def newest_mentions(mentions: DataFrame) -> DataFrame:
    """:func:`current_fields` from field mentions."""
    return keep_group_max(mentions, ["order_request_id", "field"], "created_at")


def field_history(parsed: DataFrame) -> DataFrame:
    """Periods in which a field of a request kept its values.

    Of several mentions at one time the highest patch id counts.  A period
    starts with the first mention of new values and lasts until the next one
    starts; the last has no ``valid_to``.
    """
    field = Window.partitionBy("order_request_id", "field").orderBy("created_at")
    values = F.struct("value", "value2")
    mentions = (field_mentions(parsed).groupBy("order_request_id", "field", "created_at")
                .agg(F.max(F.struct("patch_id", "value", "value2")).alias("_newest"))
                .select("order_request_id", "field", F.col("created_at"), "_newest.*"))
    return (mentions.withColumn("_before", F.lag(values).over(field))
            .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values))
            .select("order_request_id", "field", F.col("created_at").alias("valid_from"),
                    F.lead("created_at").over(field).alias("valid_to"), "patch_id", "value", "value2"))


def latest_field(current: DataFrame, field: str) -> DataFrame:
    """The current rows of one field, named as in the report."""
    rows = current.where(F.col("field") == field)
    if field == "specimen":
        return rows.select("order_request_id", "patch_id", F.col("value").alias("specimen_barcode"),
                           F.col("value2").alias("specimen_collection_date"))
    if field == "raw_panel_code":
        return rows.select("order_request_id", "patch_id", F.col("value").alias("raw_panel_code"))
    return rows.select("order_request_id", "patch_id", F.col("value").alias("status"))


def kit_transfer_counts(requests: DataFrame, patches: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per request: kit-transfer patches and all patches (0 when none)."""
    agg = patches.groupBy(F.col("order_request_id").alias("id")).agg(
        F.count_if(F.col("created_by_endpoint") == cfg.transfer_endpoint).alias("transfer_patches"),
        F.count(F.lit(1)).alias("patches"))
    return requests.select("id").join(agg, "id", "left").select(
        "id", F.coalesce("transfer_patches", F.lit(0)).cast("bigint").alias("transfer_patches"),
        F.coalesce("patches", F.lit(0)).cast("bigint").alias("patches"))


def first_patch_author(patches: DataFrame, users: DataFrame) -> DataFrame:
    """Per request id found in the log: lowest patch id, its author and the author's email."""
    agg = patches.groupBy("order_request_id").agg(
        F.min("id").alias("first_patch_id"), F.min_by("created_by_id", "id").alias("created_by_id"))
    emails = users.select(F.col("id").alias("created_by_id"), "email")
    return agg.join(emails, "created_by_id", "left").select(
        "order_request_id", "first_patch_id", "created_by_id", "email")


def author_patch_activity(patches: DataFrame, users: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Change-log volume per author (NULL authors form one row)."""
    agg = patches.groupBy("created_by_id").agg(
        F.count(F.lit(1)).alias("patches"),
        F.count_if(F.col("created_by_endpoint") == cfg.transfer_endpoint).alias("transfer_patches"),
        F.count_distinct("order_request_id").alias("requests"),
        F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at"))
    emails = users.select(F.col("id").alias("created_by_id"), "email")
    return agg.join(emails, "created_by_id", "left").select(
        "created_by_id", "email", "patches", F.col("transfer_patches").cast("bigint").alias("transfer_patches"),
        "requests", "first_created_at", "last_created_at")


def patch_validation(parsed: DataFrame) -> DataFrame:
    """Per patch: does the document parse as an object, and which report paths it carries."""
    doc = F.col("doc")
    valid = doc.isNotNull() & J.is_object(doc)
    return parsed.select(
        "id", "order_request_id", valid.alias("json_valid"),
        F.when(valid, J.kind_at(doc, J.SUB_PRODUCTS)).alias("sub_products_kind"),
        (valid & J.has_path(doc, J.SPECIMEN)).alias("has_specimen"),
        (valid & J.has_path(doc, J.RAW_PANEL_CODE)).alias("has_raw_panel_code"),
        (valid & J.has_path(doc, J.STATUS_NAME)).alias("has_status_name"))


def validate_patches(patches: DataFrame, quarantine: str) -> DataFrame:
    """Validate every patch and write the invalid ones to ``quarantine``.

    Patches whose data is NULL or not a JSON object are stored (id and raw
    text) as Parquet under ``quarantine``; the report ignores them.  Returns
    :func:`patch_validation` of all patches.
    """
    parsed = patches.select("id", "order_request_id", "data", J.parse_doc("data").alias("doc"))
    checked = patch_validation(parsed)
    bad = parsed.where(~(F.col("doc").isNotNull() & J.is_object(F.col("doc")))).select("id", "data")
    bad.write.mode("overwrite").parquet(quarantine)
    return checked


def state_at_orders(parsed: DataFrame, requests: DataFrame, lab_orders: DataFrame) -> DataFrame:
    """Specimen, panel code and status of a request when each of its lab orders was placed.

    Orders and changes of a request form one timeline; an order takes, for
    every field, the last change that mentions it at or before the order's
    time, the highest patch id among several at one time.
    """
    entries = F.filter(_field_entries(F.col("doc")), lambda e: e["present"])
    found = parsed.select("order_request_id", "created_at", F.col("id").alias("patch_id"), entries.alias("_entries"))

    def mention(field: str):
        return F.transform(F.filter("_entries", lambda e: e["field"] == field), lambda e: F.struct(
            F.col("patch_id").alias("patch_id"), e["value"].alias("value"), e["value2"].alias("value2")))

    changes = found.where(F.size("_entries") > 0).select(
        "order_request_id", "created_at", "patch_id", *(F.get(mention(f), F.lit(0)).alias(f) for f in FIELDS))
    orders = (lab_orders.select(F.col("id").alias("lab_order_id"), "created_at", F.col("order_request_uuid").alias("uuid"))
              .join(requests.select(F.col("id").alias("order_request_id"), "uuid"), "uuid").drop("uuid"))
    past = Window.partitionBy("order_request_id").orderBy("created_at", F.col("patch_id").asc_nulls_last())
    timeline = changes.unionByName(orders, allowMissingColumns=True).withColumns(
        {field: F.last(field, ignorenulls=True).over(past) for field in FIELDS})
    return timeline.where("lab_order_id is not null").select(
        "lab_order_id", "order_request_id", F.col("created_at").alias("ordered_at"),
        F.col("specimen.value").alias("specimen_barcode"), F.col("specimen.value2").alias("specimen_collection_date"),
        F.col("raw_panel_code.value").alias("raw_panel_code"), F.col("status.value").alias("status"),
        F.col("specimen.patch_id").alias("specimen_patch_id"), F.col("raw_panel_code.patch_id").alias("panel_patch_id"),
        F.col("status.patch_id").alias("status_patch_id"))


def status_paths(parsed: DataFrame, min_share: Fraction = Fraction(1, 1000), min_requests: int = 2) -> DataFrame:
    """Orders of statuses that at least ``min_requests`` and ``min_share`` of the requests with a status go through.

    A request follows a path if it had the path's statuses in that order,
    whatever came between.  Paths have two statuses or more.
    """
    doc = F.col("doc")
    set_ = parsed.select("order_request_id", "created_at", "id", J.text_at(doc, J.STATUS_NAME).alias("status")).where("status is not null")
    order = Window.partitionBy("order_request_id").orderBy("created_at", "id")
    changed = set_.withColumn("before", F.lag("status").over(order)).where("before is null or before != status")
    courses = stored(changed.groupBy("order_request_id").agg(
        F.array_sort(F.collect_list(F.struct("created_at", "id", "status"))).alias("changes")).select(
        F.transform("changes", lambda c: F.array(c["status"])).alias("sequence")), "status-courses")
    total, longest = courses.agg(F.count("*"), F.max(F.size("sequence"))).first()
    needed = max(min_requests, -(-total * min_share.numerator // min_share.denominator))
    if total < needed:
        return parsed.sparkSession.createDataFrame([], "path array<string>, requests bigint, share double")
    # The share is set between two whole numbers of requests, so that rounding cannot move the limit.
    mined = PrefixSpan(minSupport=(needed - 0.5) / total, maxPatternLength=longest).findFrequentSequentialPatterns(courses)
    return mined.where(F.size("sequence") > 1).select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("requests"), (F.col("freq") / F.lit(total)).alias("share"))
